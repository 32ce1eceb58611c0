"""Write token ids of a corpus as flat binary files and read them back.

Every task sorts its range of document ids and writes one file of unsigned integers,
little-endian and without gaps: 16 bits each if the vocabulary fits, else 32.  Prefix sums over the tasks' totals then give each file its
place in the corpus, and a second file holds 64-bit offsets: the position of every document
in the whole id sequence, and of the end.  Readers map both files into memory.

Files are named anew at every attempt and only those named in the returned manifest count,
so a task that is run again leaves no half-written or doubled data behind.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orchard.session import materialize

#: white space of any script, as part of a character class
WHITE = r"\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}"
#: a blank between white space, or after it at the end: no safe place to cut there
NO_CUT = rf"[{WHITE}] ([{WHITE}]|\z)|\x00"
#: a blank and what stands between visible characters: splits alike whatever such words follow
JOINS = rf"(?s)\A [^{WHITE}](.*[^{WHITE}])?\z"
#: stands for a missing document id in the files
NO_ID = np.iinfo(np.int64).min


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its JSON file; names of special tokens in texts are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _joined(words: pa.StringArray, count: int) -> list[str]:
    """The words in strings of ``count`` each, cut from the array's own bytes, where they follow each other."""
    if not len(words):
        return []
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int32)[words.offset : words.offset + len(words) + 1]
    cuts = [*ends[:-1:count].tolist(), int(ends[-1])]
    return [str(memoryview(data)[a:b], "utf-8") for a, b in zip(cuts, cuts[1:])]


def _encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
    """Lists of token ids, and for each word which of them is its own.

    Words that may follow each other are encoded many at a time, several times faster than
    one by one; there, each token that opens with a blank (``Ġ`` in such vocabularies) opens a word.
    """
    joins = pc.match_substring_regex(words, JOINS)
    lines, single = _joined(words.filter(joins), 512), words.filter(pc.invert(joins)).to_pylist()
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, bool)
    opens[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True
    coded = [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast([*lines, *single], add_special_tokens=False)]
    ids = np.concatenate([np.empty(0, "<u4"), *coded])
    inside = sum(map(len, coded[: len(lines)]))
    ends = inside + np.cumsum([len(c) for c in coded[len(lines) :]], dtype=np.int64)
    starts = np.concatenate((np.flatnonzero(opens[ids[:inside]]), [inside], ends)).astype(np.int32)
    place = np.empty(len(words), np.int64)
    place[np.argsort(~joins.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(words))
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(ids)), place


def encode_batch(tokenizer: Tokenizer, texts: pa.StringArray) -> list[np.ndarray]:
    """Token ids of each text, for byte-level tokenizers.

    Such a tokenizer always splits between a visible character and a blank, so every
    distinct word of the batch is encoded once.  Texts with blanks among other white space
    are encoded whole.
    """
    whole = pc.match_substring_regex(texts, NO_CUT)
    words = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 "), "\0")
    coded = words.flatten().dictionary_encode()
    known, place = _encode_words(tokenizer, coded.dictionary)
    found = known.take(pa.array(place[coded.indices.to_numpy()]))
    ids, ends = found.flatten().to_numpy(), found.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()]
    out = [ids[a:b] for a, b in zip(ends, ends[1:])]
    for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
        out[k] = np.array(tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, "<u4")
    return out


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


class _Ranges:
    """A remote binary file that is sliced like an array; each slice reads its own bytes only."""

    def __init__(self, file, kind: str):
        self.file, self.kind = file, np.dtype(kind)

    def __len__(self) -> int:
        return self.file.size() // self.kind.itemsize

    def __getitem__(self, part: slice) -> np.ndarray:
        first, last, _ = part.indices(len(self))
        size = self.kind.itemsize
        return np.frombuffer(self.file.read_at(max(0, last - first) * size, first * size), self.kind)


def _map(uri: str, kind: str) -> np.ndarray | _Ranges:
    """A binary file as an array: mapped into memory where the disk allows it, else read by ranges."""
    system, path = _open(uri)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    return _Ranges(system.open_input_file(path), kind)


def _put(uri: str, values: np.ndarray) -> None:
    system, path = _open(uri)
    with system.open_output_stream(path) as file:
        file.write(np.ascontiguousarray(values).tobytes())


def write_tokens(
    docs: DataFrame, definition: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts into files under ``folder`` in ascending order of document ids.

    ``definition`` is the text of a byte-level tokenizer's JSON file and ``end_id`` is put
    after every document.  ``folder`` must be within reach of all executors.  Null texts count as
    empty; rows without an id come first; rows that share an id are ordered by text.

    Returns the manifest, one row per file: ``part``, ``documents``, ``tokens``, ``base`` (ids
    before the file), ``width`` (bytes of an id) and the paths ``ids``, ``doc_ids`` and ``offsets``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{folder}/{part:06d}-{uuid.uuid4().hex}"
        tokenizer, out, names, sizes = load_tokenizer(definition), None, [], []
        width = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                system, path = _open(f"{name}.ids")
                system.create_dir(os.path.dirname(path), recursive=True)
                out = system.open_output_stream(path)
            texts = pc.fill_null(batch.column(1), "").cast(pa.string())
            for ids in encode_batch(tokenizer, texts):
                out.write(np.append(ids, end_id).astype(f"<u{width}").tobytes())
                sizes.append(len(ids) + 1)
            names.append(pc.fill_null(batch.column(0), int(NO_ID)).to_numpy())
        if out is not None:
            out.close()
            _put(f"{name}.docs", np.concatenate(names).astype("<i8"))
            _put(f"{name}.sizes", np.array(sizes, "<u8"))
            yield pa.RecordBatch.from_pylist([{"part": part, "documents": len(sizes), "tokens": sum(sizes), "width": width, "name": name}])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    written = materialize(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, "part long, documents long, tokens long, width long, name string")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = _map(f"{row['name']}.sizes", "<u8")[:]
                _put(f"{row['name']}.offsets", np.concatenate(([0], sizes.cumsum())).astype("<u8") + np.uint64(row["base"]))
            yield batch

    # one row per file: few enough for one task
    bases = written.withColumn("base", F.sum("tokens").over(W.orderBy("part")) - F.col("tokens"))
    placed = bases.repartitionByRange(max(1, written.count()), "part").mapInArrow(place, bases.schema)
    return materialize(placed.select(
        "part", "documents", "tokens", "base", "width",
        *(F.concat("name", F.lit(f".{end}")).alias(column) for column, end in (("ids", "ids"), ("doc_ids", "docs"), ("offsets", "offsets"))),
    ))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it) and ``ids``, its ids in 32 bits each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, docs, offsets = _map(row["ids"], f"<u{row['width']}"), _map(row["doc_ids"], "<i8"), _map(row["offsets"], "<u8")
                for at in range(0, len(docs), 2048):
                    starts = offsets[at : at + 2049].astype(np.int64)
                    own = docs[at : at + 2048]
                    here = ids[starts[0] - row["base"] : starts[-1] - row["base"]]
                    inside = starts - starts[0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(starts[: len(own)]),
                         pa.array([here[a:b].astype("<u4").tobytes() for a, b in zip(inside, inside[1:])], pa.binary())],
                        ["doc_id", "start", "ids"],
                    )

    return manifest.mapInArrow(run, "doc_id long, start long, ids binary")
