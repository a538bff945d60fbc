"""Near-duplicate documents by word shingles, sketches, bands and exact verification.

A document's set holds its distinct runs of five lower-cased words (A-Z only);
a shorter text is one run. Documents are linked if the similarity of their
sets (intersection over union) is at least 0.75.

1. Documents with equal sets form a class; only classes are compared.
2. Each class gets a sketch of 128 places by fast similarity sketching: in each
   round every shingle is thrown into a hashed place, and places still empty
   after a round are filled by a later one. After 128 rounds every further round
   aims at one place, so that none stays empty. Two sketches agree at a place
   with a probability equal to the similarity.
3. Classes that agree on any of 32 bands of four places are candidates. At a
   similarity of 0.75 two classes miss each other with a probability of 0.000005.
4. In each band bucket all classes are compared with one centre, on full sets,
   then those still apart with another. Classes of buckets that still hold several
   components are compared pair by pair, across components only and where they
   share one of their rarest shingles, as any two similar sets do.

Defined results for odd input: a NULL, empty or wordless text has no shingles,
links with nothing and is its own component; repeated rows share a class;
documents that share an id stay separate nodes and are judged by their texts;
an empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paylake.llm.carried import carrying
from paylake.llm.components import connected_components
from paylake.llm.text_arrays import Prefix, grams, is_space, lower_ascii, mix, pieces, row_of, text_slices
from paylake.sources.sinks import scratch_folder, write_and_reload

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
PLACES = 128
BAND_PLACES = 4
#: Centres tried in a bucket after the first one, before its other pairs are compared.
MORE_CENTRES = 1
_VALUE_BITS = np.uint64(34)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: (first row, row after the last, sorted shingle hashes of each row's set, bounds by row)."""
    for first, last, data, bounds in text_slices(column):
        start, end, words = pieces(~is_space(data), bounds)
        hashes = Prefix(lower_ascii(data)).ranges(start, end)
        runs, _, run_bounds = grams(hashes, words, SHINGLE_WORDS)
        rows = [row_of(run_bounds)]
        values = [runs]
        for size in range(1, SHINGLE_WORDS):
            short = np.flatnonzero(np.diff(words) == size)
            whole, _, _ = grams(hashes[(words[short][:, None] + np.arange(size)).ravel()],
                                np.arange(len(short) + 1) * size, size)
            rows.append(short)
            values.append(mix(whole + np.uint64(size)))
        row, value = np.concatenate(rows), np.concatenate(values)
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        row, value = row[new], value[new]
        yield first, last, value, np.searchsorted(row, np.arange(last - first + 1))


def set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sketch of each set: PLACES numbers per row; a row without shingles stays 0."""
    rows = len(bounds) - 1
    out = np.zeros((rows, PLACES), np.uint64)
    open_rows = np.flatnonzero(np.diff(bounds) > 0)
    row = row_of(bounds)
    filled = np.zeros((rows, PLACES), bool)
    for turn in range(2 * PLACES):
        if not len(open_rows):
            break
        seeded = mix(values + np.uint64((turn + 1) * 0xD6E8FEB86659FD93 % 2**64))
        place = seeded >> np.uint64(57) if turn < PLACES else np.full(len(seeded), turn - PLACES, np.uint64)
        thrown = np.sort(((row.astype(np.uint64) * np.uint64(PLACES) + place) << _VALUE_BITS)
                         | (seeded & np.uint64((1 << 34) - 1)))
        cell = (thrown >> _VALUE_BITS).astype(np.int64)
        best = np.ones(len(cell), bool)
        best[1:] = cell[1:] != cell[:-1]
        cell, value = cell[best], thrown[best] & np.uint64((1 << 34) - 1)
        empty = ~filled.ravel()[cell]
        out.ravel()[cell[empty]] = mix(value[empty] + (np.uint64(turn) << _VALUE_BITS))
        filled.ravel()[cell[empty]] = True
        still = ~filled[open_rows].all(1)
        if not still.all():
            open_rows = open_rows[still]
            stays = np.zeros(rows, bool)
            stays[open_rows] = True
            values, row = values[stays[row]], row[stays[row]]
    return out


def bands(sketch: np.ndarray) -> np.ndarray:
    """A hash of each band of BAND_PLACES places, with the band's number in it."""
    parts = sketch.reshape(len(sketch), PLACES // BAND_PLACES, BAND_PLACES)
    out = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_PLACES):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, values, bounds in shingle_sets(batch.column("text")):
            size = np.diff(bounds)
            band = bands(sketches(values, bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(size),
                 pa.array(set_keys(values, bounds), mask=size == 0),
                 pa.ListArray.from_arrays(np.arange(len(band) + 1, dtype=np.int32) * band.shape[1], band.ravel())],
                names=["doc_id", "n_shingles", "set_key", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, values, bounds in shingle_sets(batch.column("text")):
            raw = values.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_keys(values, bounds)),
                 pa.array([raw[8 * a : 8 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                names=["set_key", "shingles"])


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, total = [], []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            shared.append(len(np.intersect1d(x, y, assume_unique=True)))
            total.append(len(x) + len(y) - shared[-1])
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()),
                                          pa.array(total, pa.int64())], names=["a", "b", "shared", "total"])


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sizes of the intersection and the union of the full sets of each pair (``a``, ``b``)."""
    return (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(_similarities, "a long, b long, shared long, total long"))


def _links(compared: DataFrame) -> DataFrame:
    return compared.where(100 * F.col("shared") >= MIN_SIMILARITY_PERCENT * F.col("total")).select("a", "b")


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(x, np.int64) for x in batch.column("shingles").to_pylist()]
        size = np.array([len(x) for x in sets], np.int64)
        row = pa.array(np.repeat(np.arange(len(sets)), size))
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_key").take(row), batch.column("root").take(row), pa.array(size).take(row),
             pa.array(np.concatenate([np.zeros(0, np.int64), *sets]))], names=["set_key", "root", "size", "shingle"])


def _rare_shingle_pairs(classes: DataFrame, sets: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every pair of ``classes`` (``set_key``, ``root``) with different roots that can be similar enough.

    Order both sets from rare to frequent shingles. The first one they share has at most as many shingles after it
    in either set as they still have to share, so it stands early in both: within the first seventh for sets of
    one size. Passages that many documents quote are frequent, so they pair nothing by themselves.
    """
    each = stored(sets.join(classes, "set_key").select("set_key", "root", "shingles")
                  .mapInArrow(_single_shingles, "set_key long, root long, size long, shingle long"), "shingles")
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("set_key")
    # Shingles that only one class has come first; they are counted, not kept.
    place = F.row_number().over(own.orderBy("n", "shingle")) + F.col("size") - F.count("*").over(own)
    least_shared = F.ceil(F.col("size") * MIN_SIMILARITY_PERCENT / 100)
    rare = stored(each.join(shared, "shingle").withColumn("place", place)
                  .where(F.col("place") <= F.col("size") - least_shared + 1).select("shingle", "set_key", "root", "size", "place"), "rare")
    mixed = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    rare = rare.join(mixed.select("shingle"), "shingle", "left_semi")
    other = rare.select("shingle", F.col("set_key").alias("b"), F.col("root").alias("b_root"),
                        F.col("size").alias("b_size"), F.col("place").alias("b_place"))
    # The similarity is shared / (size + b_size - shared).
    share = F.ceil((F.col("size") + F.col("b_size")) * MIN_SIMILARITY_PERCENT / (100 + MIN_SIMILARITY_PERCENT) - 1e-6)
    return (rare.withColumnRenamed("set_key", "a").join(other, "shingle").where("a < b AND root <> b_root")
            .where((F.col("size") - F.col("place") + 1 >= share) & (F.col("b_size") - F.col("b_place") + 1 >= share))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_key`` and ``component_id``, the smallest id it is linked with.

    ``component_root`` names the component itself, which also tells apart documents that share an id.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_and_reload(spark, df, scratch_folder(spark, f"near-duplicates/{name}"))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key long, bands array<long>"),
                    "signatures")
    classes = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    placed = classes.select("set_key", "first_id", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(placed.join(sizes, "bucket"), "members")

    # A class is fetched through one document that shows it; NULL ids are as good as any.
    wanted = members.select(F.col("first_id").alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
                  .mapInArrow(_full_sets, "set_key long, shingles binary")
                  .join(members.select("set_key").distinct(), "set_key", "left_semi")
                  .dropDuplicates(["set_key"]), "sets")

    # The original of edited copies meets more of them than they meet each other, so it makes the best centre.
    met = members.groupBy("set_key").agg(F.sum("n").alias("met"))
    centres = members.join(met, "set_key").groupBy("bucket").agg(
        F.max(F.struct("met", "set_key")).getField("set_key").alias("centre"))
    members = stored(members.select("bucket", "set_key").join(centres, "bucket"), "centred")
    stars = members.where("set_key <> centre").select(F.col("centre").alias("a"), F.col("set_key").alias("b")).distinct()
    compared = stored(_compare(stars, sets), "compared")
    links = _links(compared)
    roots = connected_components(links)

    def still_mixed() -> DataFrame:
        """The members of buckets that hold several components, with their roots."""
        rooted = (members.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
                  .withColumn("root", F.coalesce("root", "set_key")))
        mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        return rooted.join(mixed.where("low <> high").select("bucket"), "bucket", "left_semi")

    # Other centres join most components that the first one left apart.
    for turn in range(MORE_CENTRES):
        rest = stored(still_mixed(), "mixed")
        centre = rest.groupBy("bucket").agg(F.max(F.struct(
            F.xxhash64("set_key", F.lit(turn)), F.col("set_key").alias("a"), F.col("root").alias("a_root"))).alias("c"))
        pairs = rest.join(centre.select("bucket", "c.a", "c.a_root"), "bucket").where("root <> a_root")
        found = stored(_links(_compare(pairs.select("a", F.col("set_key").alias("b")).distinct(), sets)), "links")
        links = links.unionByName(found)
        roots = connected_components(links)

    # What is still apart is compared pair by pair across components, where a rare shingle allows a link.
    rest = still_mixed().select("set_key", "root").distinct()
    found = stored(_links(_compare(_rare_shingle_pairs(rest, sets, stored), sets)), "links")
    if not found.isEmpty():
        roots = connected_components(links.unionByName(found))

    named = (classes.select("set_key", "first_id").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
             .select("set_key", "first_id", F.coalesce("root", "set_key").alias("component_root")))
    smallest = named.groupBy("component_root").agg(F.min("first_id").alias("smallest_id"))
    by_class = stored(named.join(smallest, "component_root").select("set_key", "component_root", "smallest_id"), "classes")
    return (signed.select("doc_id", "n_shingles", "set_key").join(by_class, "set_key", "left")
            .select("doc_id", "n_shingles", "set_key", "component_root",
                    F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("smallest_id")).alias("component_id")))


@carrying("doc_id", "text")
def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of a kept one, with all their columns.

    Of each component the document with the smallest id stays; of repeated rows with that id, one.
    """
    spark = docs.sparkSession
    groups = near_duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = write_and_reload(spark, groups.where("set_key IS NOT NULL").groupBy("component_root").agg(
        F.min(F.struct("doc_id", "set_key")).alias("k")).select("k.*"), scratch_folder(spark, "near-duplicates/kept"))
    key_name = "_set_key"
    schema = StructType([*docs.schema.fields, StructField(key_name, LongType())])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [pa.array(set_keys(values, bounds), mask=np.diff(bounds) == 0)
                    for _, _, values, bounds in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays([pa.array([], pa.int64()), *keys])],
                                             names=[*batch.schema.names, key_name])

    rows = docs.mapInArrow(keyed, schema)
    chosen = kept.select(F.col("doc_id").alias("_kept_id"), F.col("set_key").alias("_kept_key"))
    first = (rows.join(chosen, (F.col(key_name) == F.col("_kept_key")) & F.col("doc_id").eqNullSafe(F.col("_kept_id")),
                       "left_semi").dropDuplicates([key_name]))
    return first.unionByName(rows.where(F.col(key_name).isNull())).select(*docs.columns)
