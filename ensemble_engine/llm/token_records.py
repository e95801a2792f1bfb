"""Token-id sequences in record files for training, with an index for shuffled reads.

A file is a run of records: data length (8 bytes), masked CRC-32C of the length (4 bytes),
data, masked CRC-32C of the data (4 bytes), all little-endian. This is the framing that common
training frameworks read. The data of a document is its id (8 bytes, signed) and its token ids
(2 bytes each where the vocabulary allows it, else 4).

The index is a table with each record's file, position and token count. Files hold documents
in ascending id order, one range of ids each.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ensemble_engine.llm.batches import text_blocks
from ensemble_engine.llm.checksums import crc32c, masked
from ensemble_engine.llm.shared_files import new_file, open_file, work_folder
from ensemble_engine.llm.token_counts import byte_letters, tokenizer_file
from ensemble_engine.tables import read_table

#: Bytes around the data of a record: length and its checksum, checksum of the data.
HEAD, TAIL = 12, 4
#: Written as the id of a document that has none.
NO_ID = np.iinfo(np.int64).min
#: Words after which a task starts a new table of token ids; it keeps the last table as well.
KEPT_WORDS = 400_000
#: Bytes of text whose words are looked up together, each distinct one once.
ENCODED_BYTES = 4 << 20
#: Bytes of record files that one read covers.
READ_BYTES = 2 << 20
#: The letter that the vocabulary writes for each byte value.
_LETTERS = byte_letters()
INDEX = ("doc_id bigint, file string, file_number int, offset bigint, length bigint, "
         "n_tokens bigint, start_in_file bigint")


def _letters_only(vocabulary: str) -> Tokenizer:
    """The vocabulary without its normalisation and splitting, for words that need neither."""
    model = json.loads(vocabulary)
    return Tokenizer.from_str(json.dumps(model | {
        "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))


class WordEncoder:
    """Token ids of texts under a vocabulary that drops white space and merges within words
    only, so that each word is encoded once and then looked up.

    New words are encoded many at a time, with a mark between them that no word contains. A
    full stop or comma after a word is a token of its own, so the word is encoded without it.
    """

    MARK, LETTERS_MARK = "\x01", "!"

    def __init__(self, vocabulary: str):
        self.whole, self.letters = Tokenizer.from_str(vocabulary), _letters_only(vocabulary)
        self.width = "<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4"
        self.stops = {c: self._ids(self.whole, c).tobytes() for c in ".,"}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        found = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, self.width)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The token ids of each text, null as an empty one."""
        rows = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = rows.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._look_up(distinct)
        ids = pa.array([self.known[w] for w in distinct], pa.binary()).take(words.indices)
        data, places = ids.buffers()[2].to_pybytes(), np.frombuffer(ids.buffers()[1], np.int32)
        ends = places[rows.offsets.to_numpy() - rows.offsets[0].as_py()].tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def _look_up(self, words: list[str]) -> None:
        """Have the ids of all `words` in the current table."""
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        new = {w for w in words if w not in self.known}
        kept = {w: self.older[w] for w in new if w in self.older}
        self.known.update(kept)
        self._learn(new - kept.keys())

    def _learn(self, new: set[str]) -> None:
        stopped = {w: w[:-1] for w in new if w[-1:] in self.stops and _ends_in_letter(w[-2:-1])}
        new = (new - stopped.keys()) | (set(stopped.values()) - self.known.keys())
        plain, others = {}, []
        for word in new:
            if word.isascii() and word.isalpha():
                plain[word] = word.lower()
                continue
            # These two letters change with their neighbours, or in length, when lowered.
            if word.isalpha() and is_normalized("NFC", word) and "Σ" not in word and "İ" not in word:
                plain[word] = word.lower().encode().decode("latin-1").translate(_LETTERS)
            elif self.MARK in word:
                self.known[word] = self._ids(self.whole, word).tobytes()
            else:
                others.append(word)
        self._encode(self.letters, self.LETTERS_MARK, list(plain), list(plain.values()))
        self._encode(self.whole, self.MARK, others, others)
        self.known.update((w, self.known[bare] + self.stops[w[-1]]) for w, bare in stopped.items())

    def _encode(self, tokenizer: Tokenizer, mark: str, words: list[str], written: list[str]) -> None:
        (mark_id,) = self._ids(tokenizer, mark)
        for i in range(0, len(words), 5_000):
            ids = self._ids(tokenizer, f" {mark} ".join([*written[i:i + 5_000], ""]))
            size, raw = ids.itemsize, ids.tobytes()
            ends = (np.flatnonzero(ids == mark_id) * size).tolist()
            starts = [0, *(e + size for e in ends[:-1])]
            self.known.update(zip(words[i:i + 5_000], (
                raw[a:b] for a, b in zip(starts, ends, strict=True)), strict=True))


def _ends_in_letter(character: str) -> bool:
    """Whether it still ends in a letter or digit when normalised and lowered. Some letters turn into
    one with a mark after it, and a stop then belongs to the mark."""
    return character.isalnum() and (character.isascii() or normalize("NFC", character.lower())[-1].isalnum())


@lru_cache(1)
def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that words stay known."""
    # Spark runs a task for each core; threads of the tokenizer's own would only get in its way.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(vocabulary)


def framed(data: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Each piece of data as a record, and the records' sizes."""
    sizes = np.array([len(d) for d in data], np.int64)
    lengths = sizes.astype("<u8").view(np.uint8)
    of_length = masked(crc32c(lengths, np.arange(8, 8 * len(data) + 1, 8))).astype("<u4")
    of_data = masked(crc32c(np.frombuffer(b"".join(data), np.uint8), np.cumsum(sizes)))
    of_data, raw = of_data.astype("<u4").tobytes(), lengths.tobytes()
    of_length = of_length.tobytes()
    return [raw[8 * i:8 * i + 8] + of_length[4 * i:4 * i + 4] + d + of_data[4 * i:4 * i + 4]
            for i, d in enumerate(data)], sizes + HEAD + TAIL


def write_token_records(docs: DataFrame, vocabulary_file: str, end_id: int, folder: str) -> None:
    """Encode every text of `docs` (`doc_id`, `text`), append `end_id`, and write the records
    under `folder`, with the index as a Parquet table in `folder`/index.

    Null and empty texts hold the end id alone; a null id comes first and is stored as the
    least integer; repeated rows are stored each.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, number = None, TaskContext.get().partitionId()
        offset = start = 0
        for block in text_blocks(batches, block_bytes=ENCODED_BYTES):
            if encode is None:
                encode = _encoder(shared.value)
                end = np.array([end_id], encode.width).tobytes()
                address, out = new_file(folder, ".records")
            ids = block.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes()
            data = [ids[8 * i:8 * i + 8] + row + end
                    for i, row in enumerate(encode(block.column("text")))]
            records, sizes = framed(data)
            out.write(b"".join(records))
            tokens = (sizes - HEAD - TAIL - 8) // len(end)
            rows = len(data)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array([address] * rows), pa.array([number] * rows, pa.int32()),
                pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(tokens),
                pa.array(start + np.cumsum(tokens) - tokens)],
                ["doc_id", "file", "file_number", "offset", "length", "n_tokens", "start_in_file"])
            offset, start = offset + int(sizes.sum()), start + int(tokens.sum())
        if encode is not None:
            out.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder of record files; `start` is the number of token ids before each
    record, over all files in order."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file_number").agg(F.sum("n_tokens").alias("n"))
    before = files.select("file_number", (F.sum("n").over(Window.orderBy("file_number"))
                                          - F.col("n")).alias("tokens_before"))
    return (index.join(F.broadcast(before), "file_number")  # a row per file
            .withColumn("start", F.col("tokens_before") + F.col("start_in_file")))


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of the index with their records' data. Neighbours are read in one piece."""
    for batch in batches:
        files = batch.column("file").to_pylist()
        offsets = batch.column("offset").to_numpy()
        ends = offsets + batch.column("length").to_numpy()
        i = 0
        while i < len(files):
            j = i + 1
            while (j < len(files) and files[j] == files[i] and offsets[j] == ends[j - 1]
                   and ends[j] - offsets[i] <= READ_BYTES):
                j += 1
            with open_file(files[i]) as f:
                f.seek(int(offsets[i]))
                found = f.read(int(ends[j - 1] - offsets[i]))
            yield batch.slice(i, j - i), unframed(found, ends[i:j] - offsets[i])
            i = j


def _read(index: DataFrame, width: int, name: str, kind: str, value) -> DataFrame:
    """`doc_id`, `start`, `n_tokens` of the records and the column `name`, the `value` of their ids."""
    arrow = {"binary": pa.binary(), "bigint": pa.int64()}[kind]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data in _stored(batches):
            ids = np.frombuffer(b"".join(d[:8] for d in data), "<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == NO_ID), rows.column("start"),
                 pa.array([(len(d) - 8) // width for d in data], pa.int64()),
                 pa.array([value(d[8:]) for d in data], arrow)], ["doc_id", "start", "n_tokens", name])

    piece = F.floor(F.col("offset") / READ_BYTES)
    placed = (index.select("file", "offset", "length", "start")
              .repartition("file", piece).sortWithinPartitions("file", "offset"))
    return placed.mapInArrow(read, f"doc_id bigint, start bigint, n_tokens bigint, {name} {kind}")


def read_token_records(index: DataFrame, width: int = 2) -> DataFrame:
    """The records that the rows of `index` name, in any selection: `doc_id`, `start`,
    `n_tokens` and `ids` (little-endian, `width` bytes each). A record whose checksums don't
    hold stops the read."""
    return _read(index, width, "ids", "binary", lambda ids: ids)


def token_record_checksums(index: DataFrame, width: int = 2) -> DataFrame:
    """Like `read_token_records`, with `ids_crc32`, the CRC-32 of the ids as 32-bit integers,
    in place of the ids."""
    return _read(index, width, "ids_crc32", "bigint",
                 lambda ids: zlib.crc32(np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()))


def unframed(records: bytes, ends: np.ndarray) -> list[bytes]:
    """The data of consecutive records, after checking lengths and checksums."""
    starts = np.append(0, ends[:-1])
    raw = np.frombuffer(records, np.uint8)
    heads = raw[(starts[:, None] + np.arange(HEAD))]
    lengths = np.ascontiguousarray(heads[:, :8]).view("<u8").ravel()
    data = [records[a + HEAD:b - TAIL] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    sizes = np.array([len(d) for d in data], np.int64)
    tails = np.ascontiguousarray(raw[(ends[:, None] - TAIL + np.arange(TAIL))]).view("<u4").ravel()
    of_length = crc32c(np.ascontiguousarray(heads[:, :8]).ravel(),
                       np.arange(8, 8 * len(data) + 1, 8))
    good = (lengths == sizes) & (masked(of_length) == np.ascontiguousarray(heads[:, 8:])
                                 .view("<u4").ravel())
    good &= masked(crc32c(np.frombuffer(b"".join(data), np.uint8), np.cumsum(sizes))) == tails
    if not good.all():
        raise ValueError(f"{int((~good).sum())} records are damaged")
    return data


def token_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to record files in a new shared folder, read them all
    back through the index, and describe what was read."""
    folder = work_folder(spark, "token-records")
    write_token_records(read_table(spark, tables_dir, "documents"),
                        tokenizer_file("word_bpe_49k.json"), 2, folder)
    return token_record_checksums(record_index(spark, folder))
