"""Packing of documents into training sequences with lexically close neighbours.

Documents are tokenised and sorted by a lexical key, so that close ones come
to stand side by side wherever they were stored; the sorted row is packed in
shards of bounded size.  A shard's documents are put into an inverted index
with BM25 weights, whose term frequencies are those of all documents.  Each
sequence starts with a seed document and is filled, greedily, with the unused
documents that the index ranks closest to it.  The last one is cut where the
sequence ends and its rest is the next seed.

The key is made of MinHash values, rare terms being likelier to be chosen than
common ones.  Documents that share the first value are told apart by the next
ones and at last by their place, so a large group spreads over many tasks.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from fundcast.session import cut_lineage

SEQUENCE = 2048
END_ID = 1
K1, B = 1.2, 0.75
# A shard ends at so many documents or tokens, whichever comes first.
SHARD_DOCS, SHARD_TOKENS = 2048, 8_000_000
# Three values of a vocabulary of up to two million fit in one number.
KEY_VALUES = 3
# Bytes of words and their ids that a worker remembers.
REMEMBERED = 32_000_000
# Bytes of text that a worker splits at a time.
BLOCK = 8_000_000
# Rows, and postings of an index, that a worker handles at a time.
ROWS, POSTINGS = 256, 1 << 17
# Two sums of the same positive 32-bit numbers, each in an order of its own, differ by less than this for each number.
ROUNDING = 2.0**-22
# A byte of no UTF-8 text, which stands for the end of one.
TEXT_END = b"\xff"
# Kinds of bytes.  Where two kinds meet, a token ends, unless one of them is open: an apostrophe or a part of a character
# beyond ASCII may belong to what stands beside it.
SPACE, WORD, SYMBOL, OPEN = 0, 1, 2, 128
KINDS = bytes(
    OPEN if c > 127 or chr(c) == "'" else SPACE if chr(c) in " \t\n\v\f\r" else WORD if chr(c).isalnum() else SYMBOL
    for c in range(256)
)
# The vocabulary writes each byte as a character: those of Latin-1 that can be seen stand for themselves, the others for one of
# those after Latin-1.  A space is left as it is, since it parts the words.
SEEN = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
LETTERS = np.where(SEEN, np.arange(256), 255 + np.cumsum(~SEEN)).astype("<u2")
LETTERS[ord(" ")] = ord(" ")
# Tokens with a meaning of their own are written like this.
SPECIAL = b"<|"

SCHEMA = "id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _pieces(texts: bytes) -> pa.Array:
    """Words and marks of lower-case UTF-8 texts, in order."""
    kinds = np.frombuffer(texts.translate(KINDS), np.uint8)
    before, after = kinds[:-1], kinds[1:]
    starts = np.ones(len(kinds), bool)
    starts[1:] = (before != after) & ((before | after < OPEN) | (before == SPACE))
    written = kinds != SPACE
    data = np.frombuffer(texts, np.uint8)[written]
    offsets = np.append(np.flatnonzero(starts[written]), len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class WordTokens:
    """Token ids of UTF-8 texts, remembering those of words.

    The vocabulary drops white space and never joins words, or letters and the
    marks beside them, so a text's ids are those of its pieces in a row.
    """

    def __init__(self, definition: str, kind: str = "<u4") -> None:
        self.kind = kind
        self.tokenizer = Tokenizer.from_str(definition)
        # Runs of lower-case letters need no further splitting.
        self.word = self.tokenizer.model.tokenize
        self._forget()

    def _forget(self) -> None:
        # The end of a text is the first word.
        self.words = pa.array([TEXT_END], pa.binary())
        self.ids = pa.array([np.array([END_ID], self.kind).tobytes()], pa.binary())

    def _split(self, pieces: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(pieces), 500):
            for found in self.tokenizer.encode_batch_fast(pieces[start : start + 500], add_special_tokens=False):
                yield found.ids

    def _learn(self, new: pa.Array) -> None:
        """Add new pieces and their ids."""
        written = b" ".join(new.to_pylist())
        pieces = written.decode("utf-8").split(" ")
        letters = LETTERS[np.frombuffer(written, np.uint8)].tobytes().decode("utf-16-le").split(" ")
        others = self._split([piece for piece in pieces if not piece.isalpha()])
        ids, ends = array("I"), array("i", [0])
        for piece, word in zip(pieces, letters):
            ids.extend([token.id for token in self.word(word)] if piece.isalpha() else next(others))
            ends.append(len(ids))
        data = np.array(ids, self.kind)
        offsets = np.array(ends, np.int32) * data.itemsize
        found = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, found])

    def _prepared(self, text: bytes | None) -> bytes | None:
        """The text in small letters; none if only the tokenizer itself can read it."""
        text = text or b""
        if SPECIAL in text:
            return None
        if text.isascii():
            return text.lower()
        written = text.decode("utf-8", "replace")
        if not is_normalized("NFC", written):
            return None
        # Python gives a capital sigma another small letter at a word's end.
        return written.replace("\u03a3", "\u03c3").lower().encode()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text and the end mark, as numbers of ``kind``."""
        if self.words.nbytes + self.ids.nbytes > REMEMBERED:
            self._forget()
        prepared = [self._prepared(t) for t in texts]
        split = _pieces(b"".join(b"%b %b " % (t or b"", TEXT_END) for t in prepared)).dictionary_encode()
        # Of the two lists of words, the short one is made the table to look in.
        met = pc.index_in(self.words, value_set=split.dictionary).fill_null(-1).to_numpy()
        known = np.flatnonzero(met >= 0)
        places = np.full(len(split.dictionary), -1)
        places[met[known]] = known
        new = places < 0
        if new.any():
            places[new] = np.arange(len(self.words), len(self.words) + new.sum())
            self._learn(split.dictionary.filter(pa.array(new)))
        ids = self.ids.take(pa.array(places)).take(split.indices)
        _, offsets, data = ids.buffers()
        ends = np.flatnonzero(places[split.indices.to_numpy()] == 0) + 1
        ends = np.frombuffer(offsets, np.int32)[ends].tolist()
        out = list(map(data.to_pybytes().__getitem__, map(slice, [0, *ends], ends)))
        for i, text in enumerate(texts):
            if prepared[i] is None:
                ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
                out[i] = np.array([*ids, END_ID], self.kind).tobytes()
        return out


@lru_cache(maxsize=1)
def _word_tokens(definition: str, kind: str) -> WordTokens:
    return WordTokens(definition, kind)


def _forget_words() -> None:
    """Give back what tokenising has left in a worker: it goes on to the later steps, which need the room."""
    _word_tokens.cache_clear()
    pa.default_memory_pool().release_unused()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with about ``BLOCK`` bytes of text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(sizes.cumsum(dtype=np.int64) // BLOCK, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Corpus:
    """What is known of all documents: the weight of each term and the mean length."""

    idf: np.ndarray
    mean_length: float
    # Order of the terms for each value of the lexical key.
    ranks: np.ndarray

    @classmethod
    def of(cls, found: np.ndarray, size: int, mean_length: float) -> Corpus:
        """``found``: in how many of the ``size`` documents each term is."""
        idf = np.log1p((size - found + 0.5) / (found + 0.5))
        # A term of one document brings it near no other.
        chance = np.where(found > 1, idf, 1e-9)
        drawn = np.random.default_rng(0).exponential(size=(KEY_VALUES, len(found))) / chance
        return cls(idf, mean_length, drawn.argsort(1).argsort(1).astype(np.int32))

    def keys(self, docs: list[np.ndarray]) -> np.ndarray:
        """Lexical key of each document; none may be without tokens."""
        ids = np.concatenate(docs).astype(np.intp)
        starts = np.cumsum([0, *map(len, docs[:-1])])
        key = np.zeros(len(docs), np.int64)
        for ranks in self.ranks:
            key = key * len(ranks) + np.minimum.reduceat(ranks.take(ids), starts)
        return key


def document_counts(docs: Iterator[np.ndarray], size: int) -> np.ndarray:
    """In how many documents each of ``size`` terms is."""
    found, some = np.zeros(size, np.int64), np.zeros(size, np.uint8)
    for i, ids in enumerate(docs, 1):
        met = np.zeros(size, np.uint8)
        met[ids] = 1
        some += met
        # As many as a byte can count.
        if i % 255 == 0:
            found += some
            some[:] = 0
    return found + some


class Bm25Index:
    """Inverted index of whole documents, given as token arrays, with the BM25 weight of each posting.

    Without a ``corpus`` the documents are all there are.  Terms that many documents share are kept as rows of a table, which are
    quicker to add up than long lists of postings.
    """

    def __init__(self, docs: list[np.ndarray], corpus: Corpus | None = None) -> None:
        self.size = len(docs)
        self.docs = docs
        lengths = np.array([len(d) for d in docs])
        # Sorted by term and document, equal numbers are the occurrences of a term in a document.
        met = np.concatenate(docs)
        met = met.astype(np.uint32 if (int(met.max()) + 1) * self.size <= 1 << 32 else np.int64)
        met *= self.size
        met += np.repeat(np.arange(self.size, dtype=met.dtype), lengths)
        met.sort()
        bounds = np.flatnonzero(np.concatenate([[True], met[1:] != met[:-1], [True]]))
        met = met[bounds[:-1]]
        found = np.bincount(met // self.size)
        corpus = corpus or Corpus.of(found, self.size, lengths.mean())
        common = found * 16 > self.size
        # Lists hold the postings of the other terms only.
        self.sizes = np.where(common, 0, found).astype(np.int32)
        self.starts = (np.cumsum(self.sizes) - self.sizes).astype(np.int32)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.table = np.zeros((int(common.sum()), self.size), np.float32)
        listed = []
        # In parts, as numbers on the way take several times the room of the tokens.
        for at in range(0, len(met), POSTINGS):
            terms, owners = np.divmod(met[at : at + POSTINGS].astype(np.int64), self.size)
            counts = np.diff(bounds[at : at + POSTINGS + 1])
            relative = lengths[owners] / corpus.mean_length
            weights = (corpus.idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * relative))).astype(np.float32)
            held = common[terms]
            self.table[self.row[terms[held]], owners[held]] = weights[held]
            listed.append((owners[~held], weights[~held], terms[~held].astype(np.int32)))
        self.owners, self.weights, terms = map(np.concatenate, zip(*listed))
        # The terms with lists, by document.
        self.terms = terms[self.owners.argsort(kind="stable")]
        self.ends = np.bincount(self.owners, minlength=self.size).cumsum()
        # What the rows of the table add to each score, for all documents at once, and how much of a score is sure.
        self.shared = np.empty((self.size, self.size), np.float32)
        self.sure = np.empty(self.size)
        for at in range(0, self.size, ROWS):
            part = slice(at, at + ROWS)
            held = (self.table[:, part] > 0).astype(np.float32)
            np.matmul(held.T, self.table, out=self.shared[part])
            self.sure[part] = 1 - ROUNDING * (held.sum(0) + 2)

    def _listed(self, doc: int) -> np.ndarray:
        """What the lists add to the scores."""
        terms = self.terms[self.ends[doc - 1] if doc else 0 : self.ends[doc]]
        starts, sizes = self.starts[terms], self.sizes[terms]
        at = np.arange(sizes.sum(), dtype=np.int32) + np.repeat(starts - np.cumsum(sizes, dtype=np.int32) + sizes, sizes)
        return np.bincount(self.owners[at], self.weights[at], minlength=self.size)

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document for the terms of one of them."""
        rows = self.row[np.unique(self.docs[doc])]
        return self._listed(doc) + self.table[rows[rows >= 0]].sum(0)

    def closest(self, doc: int) -> Callable[[np.ndarray], int]:
        """Finds the document with the highest score for ``doc``, the first of equals, among those still waiting.

        The sums made for all documents at once are rounded in another way than those of ``scores``, which decide where two
        documents are too close to tell.
        """
        scores, exact = self._listed(doc) + self.shared[doc], False

        def find(waiting: np.ndarray) -> int:
            nonlocal scores, exact
            left = np.where(waiting, scores, -1.0)
            best = int(left.argmax())
            if not exact and np.count_nonzero(left >= left[best] * self.sure[doc]) > 1:
                scores, exact = self.scores(doc), True
                best = int(np.where(waiting, scores, -1.0).argmax())
            return best

        return find


def pack_shard(docs: list[np.ndarray], room: int, size: int = SEQUENCE,
               corpus: Corpus | None = None) -> Iterator[tuple[int, int, int, bool]]:
    """Pieces (document, start, length, opens a sequence) in order of sequences.

    ``room`` is what the sequence left open by the previous shard still takes.
    """
    index = Bm25Index(docs, corpus)
    waiting = np.array([len(ids) for ids in docs])
    left, doc = int(waiting.sum()), 0
    while left:
        opens, room = room == 0, room or size
        doc = seed = doc if waiting[doc] else int((waiting > 0).argmax())
        closest = None
        while True:
            length = int(min(room, waiting[doc]))
            yield doc, len(docs[doc]) - int(waiting[doc]), length, opens
            waiting[doc] -= length
            left, room, opens = left - length, room - length, False
            if not room or not left:
                break
            closest = closest or index.closest(seed)
            doc = closest(waiting > 0)


def _shards(batches: Iterator[pa.RecordBatch], kind: str, stretch: int | None) -> Iterator[tuple[list, list[int], list[np.ndarray]]]:
    """Names, places and tokens of neighbouring documents of a stretch, by place."""
    rows: list[tuple] = []
    size = 0

    def shard() -> tuple[list, list[int], list[np.ndarray]]:
        names, places, docs = zip(*sorted(rows, key=lambda r: r[1]))
        return list(names), list(places), list(docs)

    for batch in _slices(batches):
        for name, place, ids in zip(*(batch.column(c).to_pylist() for c in ("id", "place", "ids"))):
            if stretch and rows and rows[-1][1] // stretch != place // stretch:
                yield shard()
                rows, size = [], 0
            rows.append((name, place, np.frombuffer(ids, kind)))
            size += len(rows[-1][2])
            if len(rows) >= SHARD_DOCS or size >= SHARD_TOKENS:
                yield shard()
                rows, size = [], 0
    if rows:
        yield shard()


def _in_written_order(path: Column) -> Column:
    """Sorting key of a file: numbers in its name count as numbers."""
    return F.regexp_replace(F.regexp_replace(path, "([0-9]+)", "0" * 20 + "$1"), "[0-9]*([0-9]{20})", "$1")


def pack(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text: str = "text",
         stored: bool = False, stretch: int | None = None) -> DataFrame:
    """Pieces of documents and their place in sequences of up to 2048 tokens.

    Returns per piece: ``id``; ``start`` and ``length`` in the document's ids;
    ``doc_tokens``, all ids of the document with the end mark; ``sequence_id``
    and ``offset`` there; ``ids``, the piece as little-endian 32-bit numbers.
    Every id lies in one piece, and only the last sequence of a partition has
    room left.  Null and empty texts are their end mark alone; repeated rows
    are packed each for itself; an empty table gives no pieces.

    A sequence's number is the place of its first token among those of all
    documents in the order of ``docs``, so numbers grow but have gaps.  With
    ``stored``, for ``docs`` read from Parquet files, that is the order in which
    they were written: by file name and row.  Spark reads large files first.

    Neighbours come from the whole table, or, where ``stretch`` is given, from
    the same stretch of so many tokens: a mixture of sources then holds from
    stretch to stretch.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names; it is read on the driver.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        text_of_file = file.read()
    terms = max(Tokenizer.from_str(text_of_file).get_vocab(with_added_tokens=True).values()) + 1
    kind = "<u2" if terms <= 1 << 16 else "<u4"
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(text_of_file)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(definition.value, kind)
        width, file, last, first, before = np.dtype(kind).itemsize, None, 0, 0, 0
        for rows in _blocks(batches):
            found = tokens.encode(rows.column("text").to_pylist())
            at = []
            for path, row, ids in zip(rows.column("file").to_pylist(), rows.column("row").to_pylist(), found):
                if path != file or row < last:
                    file, first, before = path, row, 0
                last = row
                at.append((first, before, len(ids) // width))
                before += at[-1][2]
            columns = [pa.array(c, pa.int64()) for c in zip(*at)]
            yield pa.RecordBatch.from_arrays([rows.column("file"), *columns, rows.column("id"), pa.array(found, pa.binary())],
                                             ["file", "first", "before", "n", "id", "ids"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _forget_words()
        found = document_counts((np.frombuffer(ids, kind) for batch in batches for ids in batch["ids"]), terms)
        yield pd.DataFrame({"term": np.flatnonzero(found), "docs": found[found > 0]})

    place_of = docs.metadataColumn("_metadata") if stored else None
    chosen = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").cast("string").cast("binary").alias("text"),
        (place_of["file_path"] if stored else F.spark_partition_id().cast("string")).alias("file"),
        (place_of["row_index"] if stored else F.lit(0).cast("long")).alias("row"),
    )
    id_type = chosen.schema["id"].dataType.simpleString()
    tokenised = cut_lineage(chosen.mapInArrow(tokenise, f"file string, first long, before long, n long, id {id_type}, ids binary"))
    # One row for each stretch of a file, or each partition, that a task has read.
    parts = tokenised.groupBy("file", "first").agg(F.sum("n").alias("n"), F.count("*").alias("docs"))
    size, length = parts.agg(F.sum("docs"), F.sum("n")).first()
    earlier = Window.orderBy(_in_written_order(F.col("file")), "file", "first").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    # As many rows as the vocabulary has terms.
    counts = tokenised.select("ids").mapInPandas(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    found = np.zeros(terms, np.int64)
    found[counts["term"].to_numpy(int)] = counts["docs"]
    corpus = context.broadcast(Corpus.of(found, size or 0, (length or 0) / max(size or 0, 1)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_words()
        for rows in _slices(batches):
            key = corpus.value.keys([np.frombuffer(ids, kind) for ids in rows.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(key), *rows.columns], ["key", *rows.schema.names])

    def written(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), out.types)], schema=out)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_words()
        sequence = room = 0
        for names, places, shard in _shards(batches, kind, stretch):
            rows = []
            for doc, start, length, opens in pack_shard(shard, room, corpus=corpus.value):
                if opens:
                    sequence, room = places[doc] + start, SEQUENCE
                rows.append((names[doc], start, length, len(shard[doc]), sequence, SEQUENCE - room,
                             shard[doc][start : start + length].astype("<u4").tobytes()))
                room -= length
                if len(rows) == ROWS:
                    yield written(rows)
                    rows = []
            if rows:
                yield written(rows)

    # Parts are as few as the tasks that read the documents.
    placed = tokenised.join(F.broadcast(parts), ["file", "first"]).select((F.col("start") + F.col("before")).alias("place"), "id", "ids")
    placed = placed.mapInArrow(keys, f"key long, place long, id {id_type}, ids binary")
    order = [F.floor(F.col("place") / stretch)] if stretch else []
    placed = placed.orderBy(*order, "key", "place")
    out = to_arrow_schema(StructType.fromDDL(SCHEMA.format(id_type=id_type)))
    return placed.select("id", "place", "ids").mapInArrow(pack_partition, SCHEMA.format(id_type=id_type))
