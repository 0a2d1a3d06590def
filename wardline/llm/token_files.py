"""Files of token ids in the order of the documents' keys, as training jobs read them.

``write`` encodes all documents and stores their ids in a folder:

- ``ids/part-*.ids``: the ids of consecutive documents, coded in segments by
  ``wardline.llm.id_coder``, then an Arrow table with the key and number of ids
  of each document, then that table's size as 8 bytes;
- ``index``: a Parquet table with the number of documents and ids in each file.

``read`` gives the documents back from these files alone. A file that a task
didn't finish never gets its name, so a repeated task replaces nothing but equal
files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm import id_coder
from wardline.llm.tables import broadcast_if_small
from wardline.llm.word_ids import WordIds
from wardline.session import store
from wardline.streaming.storage import make_dirs

# Ids coded together; a document may go on in the next segment.
SEGMENT = 1 << 22
_SIZE = np.dtype("<u8")
# Files up to this number have their places broadcast.
_BROADCAST_FILES = 100_000


@lru_cache(maxsize=1)
def _encoder(config: str) -> WordIds:
    """The worker's encoder; it outlives a task, and so do the words it knows."""
    return WordIds(config)


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, ids): the packed ids of every document, ``end_id`` being the last; null counts as empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            ids = [encoder.encode(t.as_buffer().to_pybytes()) + end for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(ids, pa.binary())], names=["key", "ids"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    return rows.mapInArrow(encode, "key long, ids binary")


def write(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2, text: str = "text", key: str = "doc_id", segment: int = SEGMENT
) -> None:
    """Writes the ids of all documents, in ascending order of their keys, into a new ``folder``.

    Keys are whole numbers. Null keys come first; documents that repeat a key stand side by side.
    """
    spark = docs.sparkSession
    wide = WordIds(open(tokenizer_file, encoding="utf-8").read()).kind
    # Finding the ranges of keys reads the rows once more, so they are encoded and stored first.
    encoded = store(encode_documents(docs, tokenizer_file, end_id, text, key), "token-ids")
    make_dirs(spark, f"{folder}/ids")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths, waiting, held = [], [], [], 0
        files, root = _opened(f"{folder}/ids")
        name = f"part-{TaskContext.get().partitionId():06d}.ids"
        draft = f"{root}/_{uuid.uuid4().hex}"
        out = None
        for batch in batches:
            out = out or files.open_output_stream(draft)
            keys.append(batch.column("key"))
            for ids in batch.column("ids"):
                packed = np.frombuffer(ids.as_buffer(), wide)
                lengths.append(len(packed))
                waiting.append(packed)
                held += len(packed)
                while held >= segment:
                    joined = np.concatenate(waiting)
                    out.write(id_coder.encode(joined[:segment]))
                    waiting, held = [joined[segment:]], held - segment
        if out is None:
            return
        if held:
            out.write(id_coder.encode(np.concatenate(waiting)))
        table = pa.table({"key": pa.chunked_array(keys), "n": pa.array(lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        out.write(sink.getvalue())
        out.write(np.array([sink.getvalue().size], _SIZE).tobytes())
        out.close()
        files.move(draft, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "documents": [len(lengths)], "ids": [sum(lengths)]})

    ordered = encoded.repartitionByRange("key").sortWithinPartitions("key", "ids")
    ordered.mapInArrow(save, "file string, documents long, ids long").write.parquet(f"{folder}/index")


def _documents(content: memoryview) -> Iterator[tuple[np.ndarray, int]]:
    """Pieces of a file's documents, in order, each with the place of its document in the file's table."""
    lengths = _table(content).column("n").to_numpy()
    ends = np.cumsum(lengths)
    at, done = 0, 0
    while done < (ends[-1] if len(ends) else 0):
        ids, at = id_coder.decode(content, at)
        first = int(np.searchsorted(ends, done, "right"))
        last = int(np.searchsorted(ends, done + len(ids), "left"))
        cuts = np.r_[0, ends[first:last] - done, len(ids)]
        for place, (start, end) in enumerate(zip(cuts, cuts[1:]), first):
            yield ids[start:end], place
        done += len(ids)


def _table(content: memoryview) -> pa.Table:
    size = int(np.frombuffer(content[-_SIZE.itemsize :], _SIZE)[0])
    return pa.ipc.open_stream(content[-_SIZE.itemsize - size : -_SIZE.itemsize]).read_all()


def read(spark: SparkSession, folder: str, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """(key, start, n_tokens, ids_crc32, ids) of all stored documents.

    ``start`` is the number of ids of all documents before. ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit numbers.
    ``ids`` is left out if not asked for. A damaged file raises BrokenBlock.
    """
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = index.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("_before"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(f"{folder}/ids")
    name = F.element_at(F.split("path", "/"), -1)
    placed = files.select(name.alias("file"), "content").join(broadcast_if_small(starts, _BROADCAST_FILES), "file")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, before in zip(batch.column("content"), batch.column("_before").to_pylist()):
                data = memoryview(content.as_buffer())
                table = _table(data)
                lengths = table.column("n").to_numpy()
                sums = np.zeros(len(lengths), np.int64)
                table = table.append_column("start", pa.array(before + np.cumsum(lengths) - lengths))
                texts, first, held = [[]], 0, 0

                def finished(last: int) -> Iterator[pa.RecordBatch]:
                    part = table.slice(first, last - first)
                    part = pa.table([part["key"], part["start"], part["n"], sums[first:last]], names=["key", "start", "n_tokens", "ids_crc32"])
                    if with_ids:
                        ids = [np.concatenate(t).astype(np.int64) for t in texts[: last - first]]
                        part = part.append_column("ids", pa.array(ids, pa.list_(pa.int64())))
                    return part.to_batches(max_chunksize=10_000)

                for ids, place in _documents(data):
                    sums[place] = zlib.crc32(ids.tobytes(), sums[place])
                    if with_ids:
                        if held >= SEGMENT and place > first:
                            yield from finished(place)
                            texts, first, held = texts[place - first :], place, 0
                        while len(texts) <= place - first:
                            texts.append([])
                        texts[place - first].append(ids)
                        held += len(ids)
                yield from finished(len(lengths))

    shape = "key long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    return placed.mapInArrow(load, shape).withColumnRenamed("key", key)
