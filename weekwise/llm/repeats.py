"""Remove passages that an earlier document already has.

A passage counts if ``LENGTH`` bytes of it also start in a document with a
smaller id. Every such run of bytes has an anchor: its 16-byte string of
smallest hash. Equal runs have equal anchors, so documents are first joined on
anchors alone. Only where an anchor occurs in several documents is the text
around it compared: in tasks that each hold some anchors, all runs of
``LENGTH`` bytes with the same place relative to their anchor are sorted, and
the smallest id of each group of equal ones is its first document.

Anchors of very common passages would fill such a task. They are marked where
anchors are joined, and their runs are grouped by their own bytes instead, which
combines equal ones before they are sent, and joined with the first document of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.llm.tables import documents, pieces, stored

LENGTH = 50
GRAM = 16
#: How far an anchor can be from the start of its run.
REACH = LENGTH - GRAM
#: Bytes of text, and passages, compared at a time.
CHUNK = 1 << 20
ROWS = 100_000

#: Anchors as frequent as this, or more, are not left to one task.
COMMON = 25_000
#: Tasks that the rows of such an anchor are dealt to.
PARTS = 4096

_ANCHORS = "doc_id long, at int, gram long, first byte, last byte"
#: Passages are grouped by half of the hash, which is enough as they are compared.
_PASSAGES = "doc_id long, at int, gram int, first byte, last byte, passage binary"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.random.default_rng(LENGTH).integers(0, 1 << 63, 7, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every ``GRAM`` bytes that follow each other along the last axis."""
    grams, step = data.astype(np.uint64) + np.uint64(1), 1
    while step < GRAM:
        mixed = grams[..., :-step] * _MIX
        grams = (mixed ^ mixed >> np.uint64(32)) + grams[..., step:]
        step *= 2
    grams = grams * _MIX
    return grams ^ grams >> np.uint64(31)


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The anchors of several texts: which text, position and hash of each, and
    how far before it the first and last of its runs start."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    if len(data) < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 5
    grams = gram_hashes(data)
    lowest = (grams * _MIX >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    covered = 1
    while covered < REACH + 1:
        step = min(covered, REACH + 1 - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    doc = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(ends[doc[:len(lowest)]] - np.arange(len(lowest)) >= LENGTH)
    at = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    at, first, last = at[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]
    own = doc[at]
    return own, at - (ends - sizes)[own], grams[at].view(np.int64), at - first, at - last


def _find_anchors(batches):
    """All anchors of documents. A long text is looked at in parts, each with the
    whole of the last run that starts in it."""
    for part in (b.slice(*p) for b in batches for p in pieces(b["text"], CHUNK)):
        texts = [t or b"" for t in part["text"].to_pylist()]
        for before in range(0, max(map(len, texts)) or 1, CHUNK):
            own, at, gram, first, last = anchors([t[before:before + CHUNK + LENGTH - 1] for t in texts])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(own)), pa.array((at + before).astype(np.int32)), pa.array(gram),
                 pa.array(first.astype(np.int8)), pa.array(last.astype(np.int8))],
                ["doc_id", "at", "gram", "first", "last"])


def _binaries(rows: np.ndarray) -> pa.Array:
    """Each row of bytes as a binary value."""
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _marked(batches, often: bool):
    """Of each document, its id, bytes and some of its marked anchors at a time."""
    for batch in batches:
        for doc_id, text, found in zip(*(batch[c] for c in ("doc_id", "text", "found")), strict=True):
            own = found.values.filter(pc.equal(found.values.field("often"), often))
            for start in range(0, len(own), ROWS // 10):
                yield doc_id.as_py(), text, own.slice(start, ROWS // 10)


def _cut_passages(batches):
    """The bytes around each rare anchor that its runs can reach."""
    around = np.arange(LENGTH + REACH)
    for doc_id, text, own in _marked(batches, False):
        at = own.field("at").to_numpy()
        low = max(int(at.min()) - REACH, 0)
        data = np.frombuffer(text.as_buffer(), dtype=np.uint8)[low:int(at.max()) + LENGTH]
        padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(LENGTH, np.uint8)])
        cut = padded[(at - low)[:, None] + around]
        first, last = (own.field(c).to_numpy()[:, None] for c in ("first", "last"))
        cut[(around < REACH - first) | (around >= REACH - last + LENGTH)] = 0  # what no run reaches
        gram = (gram_hashes(cut[:, REACH:REACH + GRAM])[:, 0] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(at), doc_id)), own.field("at"), pa.array(gram), own.field("first"),
             own.field("last"), _binaries(cut)], ["doc_id", "at", "gram", "first", "last", "passage"])


def _cut_runs(batches):
    """Every run of each common anchor."""
    for doc_id, text, own in _marked(batches, True):
        at, first, last = (own.field(c).to_numpy().astype(np.int64) for c in ("at", "first", "last"))
        n = first - last + 1
        start = np.repeat(at - first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        runs = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text.as_buffer(), dtype=np.uint8), LENGTH)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(start), doc_id)), pa.array(start.astype(np.int32)), _binaries(runs[start])],
            ["doc_id", "start", "run"])


def repeated_runs(doc: np.ndarray, first: np.ndarray, last: np.ndarray,
                  passages: np.ndarray) -> np.ndarray:
    """For each passage and distance before its anchor, whether the run that
    starts there also occurs in a document with a smaller id."""
    found = np.zeros((len(doc), REACH + 1), dtype=bool)
    for before in range(REACH + 1):
        rows = np.flatnonzero((last <= before) & (before <= first))
        if len(rows) < 2:
            continue
        runs = np.zeros((len(rows), 56), dtype=np.uint8)
        runs[:, :LENGTH] = passages[rows, REACH - before:REACH - before + LENGTH]
        words = runs.view(np.uint64)
        hashes = (words * _ODD).sum(axis=1, dtype=np.uint64)
        order = np.argsort(hashes, kind="stable")
        differ = (words[order[1:]] != words[order[:-1]]).any(axis=1)
        if (differ & (hashes[order[1:]] == hashes[order[:-1]])).any():  # different runs of one hash
            order = np.lexsort(words.T)
            differ = (words[order[1:]] != words[order[:-1]]).any(axis=1)
        new = np.flatnonzero(np.concatenate(([True], differ)))
        lowest = np.minimum.reduceat(doc[rows][order], new)
        found[rows[order], before] = doc[rows][order] > np.repeat(lowest, np.diff(np.append(new, len(rows))))
    return found


def _compare(batches):
    """Rows come sorted by anchor; anchors are never parted."""
    held: list[pa.RecordBatch] = []

    def judged(rows: pa.Table):
        doc, at, first, last = (rows[c].to_numpy() for c in ("doc_id", "at", "first", "last"))
        passages = np.frombuffer(b"".join(rows["passage"].to_pylist()), dtype=np.uint8)
        found = repeated_runs(doc, first, last, passages.reshape(len(doc), -1))
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array((at[row] - high + 1).astype(np.int32)),
             pa.array((at[row] - low + LENGTH).astype(np.int32))], ["doc_id", "start", "end"])

    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= ROWS:
            rows = pa.Table.from_batches(held).combine_chunks()
            gram = rows["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield judged(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
    if held:
        yield judged(pa.Table.from_batches(held))


def _common_anchors(texts: DataFrame, common: int) -> DataFrame:
    """Anchors that occur about ``common`` times or more, judged by some of the
    documents. No single one counts for more than a tenth."""
    share = max(1, common // 400)
    least = common // share
    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    return (some.mapInArrow(_find_anchors, _ANCHORS).groupBy("gram", "doc_id").count()
            .groupBy("gram").agg(F.sum(F.least("count", F.lit(max(1, least // 10)))).alias("count"))
            .where(F.col("count") >= least).select("gram", F.lit(True).alias("expected")))


def repeated_passages(docs: DataFrame, copies: DataFrame, common: int = COMMON) -> DataFrame:
    """All byte ranges, ``start`` to before ``end``, that documents repeat from
    one with a smaller id. They may overlap. ``docs`` has ``doc_id`` and ``text``.
    Those in ``copies`` repeat the whole text of an earlier one. They are left out
    when their anchors have been found, as these take less room than the texts.

    Anchors expected to be common are dealt to many tasks at once. Those that turn
    out to be common are marked then, so no group of passages is larger than
    ``common``.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    expected = stored(_common_anchors(texts, common), "common-anchors")
    place = F.when(F.col("expected"), F.pmod(F.xxhash64("doc_id", "at"), F.lit(PARTS))).otherwise(0)
    same = Window.partitionBy("gram", "_place")
    shared = (texts.mapInArrow(_find_anchors, _ANCHORS).join(expected, "gram", "left")
              .withColumn("_place", place)
              .withColumn("_least", F.min("doc_id").over(same)).withColumn("_most", F.max("doc_id").over(same))
              .withColumn("often", F.coalesce("expected", F.count("*").over(same) >= common))
              .where("expected OR _least < _most"))
    found = stored(shared.groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "first", "last", "often")).alias("found"))
        .join(copies, "doc_id", "left_anti"), "repeat-anchors")
    marked = texts.join(found, "doc_id")
    parts = (marked.mapInArrow(_cut_passages, _PASSAGES).repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_compare, "doc_id long, start int, end int").withColumn("run", F.lit(None).cast("binary")))
    if found.where(F.exists("found", lambda a: a["often"])).isEmpty():
        return parts.drop("run")
    # One query for both, so that the texts are sent to their anchors only once.
    parts = stored(parts.unionByName(marked.mapInArrow(_cut_runs, "doc_id long, start int, run binary").withColumn(
        "end", F.col("start") + LENGTH)), "repeat-passages")
    runs = parts.where("run IS NOT NULL")
    firsts = stored(runs.groupBy("run").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
                    .where("_first < _last").select("run", "_first"), "first-runs")
    return parts.where("run IS NULL").drop("run").unionByName(
        runs.join(firsts, "run").where("doc_id > _first").select("doc_id", "start", "end"))


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """What is left of the texts, and the joined ranges that are not."""
    out = []
    for text, own in zip(texts.to_pylist(), ranges.to_pylist(), strict=True):
        spans, kept, done = [], [], 0
        for r in sorted(own or [], key=lambda r: r["start"]):
            if spans and r["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], r["end"])
            else:
                spans.append(dict(r))
        for s in spans:
            kept.append(text[done:s["start"]])
            done = s["end"]
        out.append({"spans": spans, "kept": b"".join([*kept, text[done:]])})
    return pa.array(out, pa.struct([("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                                    ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """Cut from every text the passages that a document with a smaller id has.

    ``docs`` has ``doc_id``, once each, and ``text``, taken as UTF-8 bytes. Each byte within
    ``LENGTH`` bytes that also start in an earlier document goes, judged on the
    texts as they are. Returns ``doc_id``, ``n_bytes``, ``spans`` (the removed
    ranges) and ``kept`` (the other bytes). A null text is an empty one, shorter
    texts than ``LENGTH`` stay, and rows without an id stay as they are and remove
    nothing. Copies of a whole text are found by two hashes of it, so that only
    its first document is compared with others. Passages that occur about ``common``
    times or more are compared by many tasks, with the same result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text")
    long = texts.where((size >= LENGTH) & F.col("doc_id").isNotNull())
    hashed = long.select(
        "doc_id", size.alias("size"), F.xxhash64("text").alias("one"),
        F.xxhash64(F.lit(1), "text").alias("two"))
    key = ["size", "one", "two"]
    firsts = hashed.groupBy(*key).agg(F.min("doc_id").alias("_first"))
    copies = stored(hashed.join(firsts, key).where("doc_id > _first").select("doc_id", "size"),
                    "repeat-copies")
    ranges = stored(repeated_passages(long, copies, common).unionByName(
        copies.select("doc_id", F.lit(0).alias("start"), F.col("size").alias("end")))
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "repeat-ranges")
    without = F.arrow_udf(_without, "struct<spans:array<struct<start:int,end:int>>,kept:binary>")
    return (texts.join(ranges, "doc_id", "left")
            .select("doc_id", size.cast("long").alias("n_bytes"),
                    without(F.col("text").cast("binary"), F.col("ranges")).alias("_left"))
            .select("doc_id", "n_bytes", "_left.spans", "_left.kept"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``remove_repeats`` takes from the whole ``documents`` table: for each
    document its bytes, those removed, in how many ranges, and a digest of the
    rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
