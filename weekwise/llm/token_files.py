"""Token-id files: documents as integers in Simple-8b words.

A table of Parquet files holds one row for each document, in ascending order
of ``doc_id``:

* ``part`` and ``doc_id``: rows are sorted by both, and so is the collection;
* ``n_tokens`` and ``before``: how many ids the document has, and those before
  it in the same part;
* ``words``: little-endian 64-bit words. The upper four bits select how many
  ids of how many bits each the other sixty hold, lowest bits first. Selector
  0 is an escape for an id of more than sixty bits, which stands in ``raw``;
* ``raw``: the escaped ids, in order, as 64-bit words;
* ``marks``: for every 1024th word, how many ids are before it, so that a
  reader can start there.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.llm.tables import documents, pieces
from weekwise.sources.tables import work_dir

#: Ids in a word and bits of each, by selector less one.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10),
            (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
COUNTS = np.array([1] + [n for n, _ in PACKINGS] + [0])
MARK_WORDS = 1024
#: Bytes of text, and different words remembered, at a time.
CHUNK = 1 << 20
KNOWN_WORDS = 600_000
#: Punctuation between a letter and white space.
WORD_END = r"([A-Za-z])([!-/:-@\[-`{-~]+)(\s|$)"

SCHEMA = "doc_id long, n_tokens int, before long, words binary, raw binary, marks array<int>"


def pack(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of several documents, which follow each other in ``ids``.

    Returns the words, how many each document has, and the escaped ids. A word
    takes as many of a document's next ids as fit.
    """
    ids = ids.astype(np.uint64)
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(ids))
    takes, selectors = np.ones(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.uint64)
    small, widest = np.arange(len(ids)), int(ids.max(initial=0)).bit_length()
    first = next((s for s, (_, bits) in enumerate(PACKINGS, 1) if bits >= widest), len(PACKINGS))
    for selector in range(first, 0, -1):
        count, bits = PACKINGS[selector - 1]
        small = small[ids[small] >> np.uint64(bits) == 0]
        if not len(small):
            break
        last = np.flatnonzero(np.append(np.diff(small) != 1, True))
        run = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(small)) + 1
        own = small[run >= np.minimum(count, left[small])]
        takes[own], selectors[own] = count, selector
    steps, at, i = np.minimum(takes, left).tolist(), [], 0
    while i < len(steps):
        at.append(i)
        i += steps[i]
    at = np.array(at, dtype=np.int64)
    chosen = selectors[at]
    words = chosen << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, dtype=np.uint64)])
    for selector in np.unique(chosen[chosen > 0]).tolist():
        count, bits = PACKINGS[selector - 1]
        own = np.flatnonzero(chosen == selector)
        start, rest = at[own], left[at[own]]
        for j in range(count):
            words[own] |= np.where(j < rest, padded[start + j], 0).astype(np.uint64) << np.uint64(j * bits)
    return words, np.diff(np.searchsorted(at, ends), prepend=0), ids[at[chosen == 0]]


def unpack(words: np.ndarray, n_words: np.ndarray, raw: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of several documents: the reverse of ``pack``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    offsets = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), dtype=np.uint64)
    ids[offsets[selector == 0]] = raw
    for s in np.unique(selector[selector > 0]).tolist():
        count, bits = PACKINGS[s - 1]
        own = np.flatnonzero(selector == s)
        for j in range(count):
            ids[offsets[own] + j] = words[own] >> np.uint64(j * bits) & np.uint64((1 << bits) - 1)
    bounds = np.concatenate([offsets, [len(ids)]])
    first = bounds[np.cumsum(n_words) - n_words]
    return ids[np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))]


class _Words:
    """The ids of the words met so far, also in earlier tasks of the process.
    All are forgotten when there are too many."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer does not mark the ends of words")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.lengths, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint32)

    @staticmethod
    def is_letters(word: str) -> bool:
        """Whether the word still has only letters as tokenizers see it: composed
        and in lower case, some letters are a letter and a mark."""
        return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())

    def encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words as one text, and how many there are up to each
        end of a word."""
        ids = np.array(self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False)[0].ids, dtype=np.uint32)
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The row of each word in ``lengths``."""
        if len(self.rows) > KNOWN_WORDS:
            self.forget()
        if new := [w for w in dict.fromkeys(words) if w not in self.rows]:
            plain = [w for w in new if self.is_letters(w)]
            together, lengths = self.encode_joined(plain)
            if len(lengths) != len(plain):  # some of them have no ids or several ends
                plain, (together, lengths) = [], self.encode_joined([])
            joined = set(plain)
            other = [w for w in new if w not in joined]
            alone = [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
            first = len(self.rows)
            self.rows.update(zip(chain(plain, other), range(first, first + len(new)), strict=True))
            self.lengths = np.concatenate([self.lengths, lengths, [len(x) for x in alone]]).astype(np.int64)
            self.ids = np.append(self.ids, np.append(
                together, np.fromiter(chain.from_iterable(alone), dtype=np.uint32)))
        return np.fromiter(map(self.rows.__getitem__, words), dtype=np.int64, count=len(words))


@cache
def _words(tokenizer_file: str) -> _Words:
    return _Words(tokenizer_file)


def token_ids(texts: pa.Array, tokenizer_file: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each followed by ``end_id``, and how many
    each has.

    For tokenizers that ignore white space and case, keep words of letters
    whole until they look for their parts, mark the ends of words, and never
    join letters with punctuation: each different word is encoded once and then looked up.
    Punctuation after a word counts as a word, but not in texts that may name
    a special token. Words with other letters than A to Z are looked up as they
    are, as lower case can change how letters and marks are composed.
    """
    texts = pc.fill_null(texts, "")
    apart = pc.replace_substring_regex(texts, WORD_END, r"\1 \2\3")
    split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, apart))
    n_words = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    coded = split.flatten().dictionary_encode()
    words = _words(tokenizer_file)
    different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
    rows = words.look_up([w.lower() if w.isascii() and "<|" not in w else w for w in different])
    lengths, ids = np.append(words.lengths, 1), np.append(words.ids, np.uint32(end_id))
    at = np.insert(rows[coded.indices.to_numpy()], np.cumsum(n_words), len(lengths) - 1)
    taken = lengths[at]
    offsets = (np.cumsum(lengths) - lengths)[at]
    found = ids[np.repeat(offsets - (np.cumsum(taken) - taken), taken) + np.arange(int(taken.sum()))]
    return found, np.diff(np.cumsum(taken)[np.cumsum(n_words + 1) - 1], prepend=0)


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value for each length, of so many of the 64-bit ``values``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64) * 8
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<u8"))]).cast(pa.binary())


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode ``text`` with a tokenizer and write the ids to ``path`` in
    ascending order of ``doc_id``.

    Each document's ids end with ``end_id``; a null or empty text has only
    this one. Rows without an id come first, rows that repeat one follow each
    other by their texts, and other columns are ignored. An empty table gives files without rows.
    """

    def encode(batches):
        done = 0
        for batch in batches:
            for part in (batch.slice(*p) for p in pieces(batch["text"], CHUNK)):
                ids, sizes = token_ids(part["text"], tokenizer_file, end_id)
                words, n_words, raw = pack(ids, sizes)
                large = np.add.reduceat(np.append(ids.astype(np.uint64) >> np.uint64(60) != 0, False),
                                        np.cumsum(sizes) - sizes) if len(raw) else sizes * 0
                counts = COUNTS[(words >> np.uint64(60)).astype(np.int64)]
                first = np.cumsum(n_words) - n_words
                before = np.cumsum(counts) - counts
                marks = [(before[f:f + n:MARK_WORDS] - before[f]).astype(np.int32)
                         for f, n in zip(first, n_words, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes.astype(np.int32)),
                     pa.array(done + np.cumsum(sizes) - sizes), _binary(words, n_words),
                     _binary(raw, large), pa.array(marks, pa.list_(pa.int32()))],
                    ["doc_id", "n_tokens", "before", "words", "raw", "marks"])
                done += len(ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SCHEMA).select(F.spark_partition_id().alias("part"), "*")
     .write.parquet(path))


def unpack_range(words: np.ndarray, raw: np.ndarray, marks: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to before ``stop`` of one document, of which only the
    words between two marks are unpacked."""
    first = max(int(np.searchsorted(marks, start, side="right")) - 1, 0)
    last = int(np.searchsorted(marks, stop))
    part = words[first * MARK_WORDS:last * MARK_WORDS]
    if stop <= start or not len(part):
        return np.zeros(0, dtype=np.uint64)
    escaped = int(np.count_nonzero(words[:first * MARK_WORDS] >> np.uint64(60) == 0))
    selectors = (part >> np.uint64(60)).astype(np.int64)
    raw = raw[escaped:escaped + np.count_nonzero(selectors == 0)]
    ids = unpack(part, np.array([len(part)]), raw, np.array([COUNTS[selectors].sum()]))
    return ids[start - marks[first]:stop - marks[first]]


def read_token_ranges(spark: SparkSession, path: str, start: int, count: int) -> DataFrame:
    """At most ``count`` ids of each document from its ``start``th on, counted from
    0: ``doc_id`` and ``tokens``. Long documents are not unpacked whole."""

    def decode(batches):
        for batch in batches:
            for part in (batch.slice(*p) for p in pieces(batch["words"], CHUNK)):
                rows = zip(*(part[c].to_pylist() for c in ("words", "raw", "marks", "n_tokens")), strict=True)
                ids = [unpack_range(np.frombuffer(words, "<u8"), np.frombuffer(raw, "<u8"), np.array(marks), start,
                                    min(start + count, n)).astype(np.int64) for words, raw, marks, n in rows]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int64()))],
                                                 ["doc_id", "tokens"])

    return spark.read.parquet(path).mapInArrow(decode, "doc_id long, tokens array<long>")


def decoded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents of a batch of the files in a row, and how many
    each has."""
    words, raw = ([np.frombuffer(x, dtype="<u8") for x in batch[c].to_pylist()]
                  for c in ("words", "raw"))
    sizes = batch["n_tokens"].to_numpy().astype(np.int64)
    return unpack(np.concatenate(words), np.array([len(w) for w in words]),
                  np.concatenate(raw), sizes), sizes


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read such files back: ``doc_id``, ``start``, the number of ids of all
    documents before, ``n_tokens`` and ``tokens``, an array of longs."""

    def decode(ids, sizes):
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int64)))

    return _read(spark, path, "tokens", "array<long>", decode)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Check sums of such files: ``ids_crc32``, that of the document's ids as
    little-endian 32-bit integers, instead of ``tokens``."""

    def digest(ids, sizes):
        plain, ends = ids.astype("<u4"), np.cumsum(sizes)
        return pa.array([zlib.crc32(plain[e - n:e]) for e, n in zip(ends, sizes, strict=True)], pa.int64())

    return _read(spark, path, "ids_crc32", "long", digest)


def _read(spark: SparkSession, path: str, name: str, kind: str, value) -> DataFrame:
    """Decode the files; ``value`` makes the column ``name`` of the ids of some
    documents. Only each part's number of ids is summed up for ``start``."""

    def decode(batches):
        for batch in batches:
            for part in (batch.slice(*p) for p in pieces(batch["words"], CHUNK)):
                yield pa.RecordBatch.from_arrays(
                    [part["part"], part["doc_id"], part["before"], part["n_tokens"], value(*decoded(part))],
                    ["part", "doc_id", "before", "n_tokens", name])

    files = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_size")).select(
        "part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_first"))
    return (files.drop("marks")
            .mapInArrow(decode, f"part int, doc_id long, before long, n_tokens int, {name} {kind}")
            .join(parts, "part")
            .select("doc_id", (F.col("_first") + F.col("before")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), name))


def encoded_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared work folder and return
    what ``token_digests`` finds in them. The tokenizer defaults to
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = docs.sparkSession
    path = work_dir(spark, "tokens")
    write_tokens(docs, path, file)
    return token_digests(spark, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, read back."""
    return encoded_documents(documents(spark, tables_dir))
