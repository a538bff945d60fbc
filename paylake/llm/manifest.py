"""A Merkle manifest of a table: proofs that every row belongs to one published root.

Every row is a leaf. The leaves of a group (such as a source), in the order of
their keys, are hashed by runs of 16 until one digest is left, the group's
subroot; the subroots are hashed in the same way to the root. A row's proof
holds the digests beside its own way up, so that anyone can check the row
against the root without the table.

The leaves are dealt into parts of 256, aligned with the runs. Each part hashes
its own subtree. Then parts exchange digests in butterfly rounds: the parts
below 16 neighbouring nodes swap these nodes' digests, each with its partners at
the same place below the other nodes, and all of them hash the common ancestor
for themselves. After the last round every part holds the upper half of its
proofs; nothing has to be sent down again. Where the last node of a group has
fewer parts than its neighbours, its parts each serve several partners.

Everything runs on built-in functions. A group of any size is spread over parts,
and no task sees more than 16 digests at once.

Defined results for odd input: NULL keys come first; rows with the same key
follow each other by their digest; a NULL group comes before all others; an
empty table gives an empty result. Texts of any length are hashed once and not
carried along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.sources.sinks import scratch_folder, write_and_reload

FANOUT = 16
#: Leaves of a part: two levels of runs.
PART = FANOUT * FANOUT


def digest(value: Column) -> Column:
    """Lower-case hex SHA-256."""
    return F.sha2(value.cast("binary"), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """The digest of a row: of each value's UTF-8 length, a colon and the value, or ``-`` for NULL."""
    def stated(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return digest(F.concat(*map(stated, columns)))


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position``, counting from 0 within ``group`` (not NULL) in ``order``.

    A window over a whole group would sort it in one task. Here the rows are
    dealt by ranges of the order, and each range adds the size of those before it.
    """
    spark = rows.sparkSession
    dealt = rows.repartitionByRange(group, *(F.col(c).asc_nulls_first() for c in order)).withColumn(
        "range", F.spark_partition_id())
    dealt = write_and_reload(spark, dealt, scratch_folder(spark, "manifest_ranges"))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "range").agg(F.count("*").alias("size")).select(
        group, "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy(group, "range").orderBy(*(F.col(c).asc_nulls_first() for c in order))
    return dealt.withColumn("place", F.row_number().over(own)).join(sizes, [group, "range"]).withColumn(
        "position", F.col("before") + F.col("place") - 1).drop("range", "place", "before")


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _step(digests: Column, place: Column) -> Column:
    """One step of a proof: the other digests of a run, and how many of them come first."""
    before = F.slice(digests, 1, place)
    after = F.slice(digests, place + 2, F.size(digests))
    return F.struct(place.cast("int").alias("before"), F.concat(_joined(before), _joined(after)).alias("digests"))


def _runs(digests: Column) -> Column:
    """The digest of every run of FANOUT digests."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int")),
                       lambda k: digest(_joined(F.slice(digests, k * FANOUT + 1, FANOUT))))


def _exchange(parts: DataFrame) -> DataFrame:
    """One butterfly round: every part learns its node's neighbours and hashes their common parent.

    ``parts`` has ``part`` (which one), ``tree``, ``node`` (its number on this
    level), ``nodes`` (how many there are), ``member`` and ``members`` (the
    part's number among those below the node), ``top`` (the node's digest) and
    ``path`` (the steps of the proof so far).
    """
    above = parts.withColumn("parent", F.floor(F.col("node") / FANOUT))
    width = above.groupBy("tree", "parent").agg(F.max("members").alias("width"))
    met = above.join(width, ["tree", "parent"]).select(
        "tree", "parent", F.explode(F.sequence("member", F.col("width") - 1, F.col("members"))).alias("member"),
        F.struct("node", "top", "members").alias("partner")
    ).groupBy("tree", "parent", "member").agg(F.sort_array(F.collect_list("partner")).alias("partners"))
    place = (F.col("node") % FANOUT).cast("int")
    tops = F.transform("partners", lambda p: p.top)
    alone = F.col("nodes") == 1

    def members(partners: Column) -> Column:
        return F.aggregate(partners, F.lit(0).cast("long"), lambda total, p: total + p.members)

    return above.join(met, ["tree", "parent", "member"]).select(
        "part", "tree", F.col("parent").alias("node"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"),
        (members(F.slice("partners", F.lit(1), place)) + F.col("member")).alias("member"),
        members(F.col("partners")).alias("members"),
        F.when(alone, F.col("top")).otherwise(digest(_joined(tops))).alias("top"),
        F.when(alone, F.col("path")).otherwise(F.concat("path", F.array(_step(tops, place)))).alias("path"))


def _to_the_top(parts: DataFrame, most: int) -> DataFrame:
    """Exchange until trees of up to ``most`` nodes have one left."""
    spark = parts.sparkSession
    while most > 1:
        # Stored, as a round reads its parts three times; unstored, the plan would triple with every round.
        parts = write_and_reload(spark, parts, scratch_folder(spark, "manifest_rounds"))
        parts, most = _exchange(parts), -(-most // FANOUT)
    return parts


def prove(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """``leaves`` (with ``leaf``, see :func:`row_digest`) with ``subroot``, ``root`` and ``proof``.

    ``proof`` lists the steps from the leaf to the root; :func:`folded` computes
    the root from a leaf and its proof. Other columns are carried along, but
    travel with the leaves, so large ones are best left out.
    """
    spark = leaves.sparkSession
    others = [c for c in leaves.columns if c != "leaf"]
    # Stored, so that the table is hashed once. A NULL group gets a name that sorts before all others.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                          F.col(key).alias("key"), "leaf", F.struct(*others).alias("others"))
    named = write_and_reload(spark, named, scratch_folder(spark, "manifest_leaves"))
    sizes = named.groupBy("tree").agg(F.count("*").alias("leaves")).withColumn("all", F.lit(0))
    trees = write_and_reload(spark, numbered(sizes, "all", ["tree"]), scratch_folder(spark, "manifest_trees"))
    largest, count = trees.agg(F.coalesce(F.max("leaves"), F.lit(0)), F.count("*")).first()

    rows = numbered(named, "tree", ["key", "leaf"]).groupBy("tree", F.floor(F.col("position") / PART).alias("number")).agg(
        F.sort_array(F.collect_list(F.struct("position", "leaf", "others"))).alias("rows"))
    rows = rows.withColumn("leaves", F.transform("rows", lambda r: r.leaf)).withColumn("runs", _runs(F.col("leaves")))
    rows = write_and_reload(spark, rows, scratch_folder(spark, "manifest_parts"))

    # A tree of one leaf is not hashed again, and one of a single run only once.
    own_top = (F.when(F.col("total") == 1, F.col("first")).when(F.col("total") <= FANOUT, F.col("runs")[0])
               .otherwise(digest(_joined(F.col("runs")))))
    parts = rows.select("tree", "number", "runs", F.col("leaves")[0].alias("first")).join(
        trees.select("tree", F.col("leaves").alias("total"), F.col("position").alias("place")), "tree")
    nodes = F.ceil(F.col("total") / PART)
    parts = _to_the_top(parts.select(
        F.struct("tree", "number", "total", "place").alias("part"), "tree", F.col("number").alias("node"), nodes.alias("nodes"),
        F.lit(0).cast("long").alias("member"), F.lit(1).cast("long").alias("members"), own_top.alias("top"),
        F.array().cast("array<struct<before:int,digests:string>>").alias("path")), -(-largest // PART))
    # From here on the groups are the nodes, and their parts go on exchanging.
    parts = _to_the_top(parts.select(
        F.struct("part.*", F.col("top").alias("subroot")).alias("part"), F.lit("").alias("tree"), F.col("part.place").alias("node"),
        F.lit(count).cast("long").alias("nodes"), F.col("part.number").alias("member"),
        F.ceil(F.col("part.total") / PART).alias("members"), "top", "path"), count)
    upper = parts.select("part.tree", "part.number", "part.total", "part.subroot", F.col("top").alias("root"), "path")

    def proven(row: Column, place: Column) -> Column:
        run = F.floor(place / FANOUT).cast("int")
        lower = [F.when(F.col("total") > 1, _step(F.slice("leaves", run * FANOUT + 1, F.lit(FANOUT)), place % FANOUT)),
                 F.when(F.col("total") > FANOUT, _step(F.col("runs"), run))]
        return F.struct(row.others.alias("others"), row.leaf.alias("leaf"), F.array_compact(F.array(*lower)).alias("lower"))

    found = rows.join(upper, ["tree", "number"]).select(
        F.inline(F.transform("rows", proven)), "subroot", "root", "path")
    return found.select("others.*", "leaf", "subroot", "root", F.concat("lower", "path").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    def step(own: Column, s: Column) -> Column:
        cut = s.before * 64
        return digest(F.concat(s.digests.substr(F.lit(1), cut), own, s.digests.substr(cut + 1, F.length(s.digests))))

    return F.aggregate(proof, leaf, step)


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf to the root and from left to right."""
    return _joined(F.transform(proof, lambda s: s.digests))
