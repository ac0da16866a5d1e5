"""Mix sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies that each of its
documents should have on average.  The whole part is taken as is.  For the
fraction, two documents at a time exchange probability, weighted by size, until
one of them has 0 or 1: each document keeps its chance, and the expected words
of the pair never change.  Small groups of documents do this first; what each
group leaves over meets again in the next level of a tree, up to one document
per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.llm.shared import stored

# Documents, on average, that settle in one row of one task.
GROUP = 256


def source_targets(sources: DataFrame, budget: Column | float, limit: float = 2.0) -> DataFrame:
    """Share ``budget`` words among ``sources`` (source, source_size, weight) by weight.

    No target exceeds ``limit`` times the source's size; what is cut off is
    shared by weight among the others.  Adds the column ``target``.  The table
    has one row per source and is ordered in one task.
    """
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    most = F.col("source_size") * F.lit(limit)
    left = F.lit(budget) - F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levelled = sources.withColumn("level", level).withColumn("full", most <= F.col("weight") * F.col("level"))
    # The first source that is not full sets the level of all that are not.
    common = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(
        by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levelled.withColumn("target", F.when(F.col("full"), most).otherwise(F.col("weight") * common)).drop("level", "full")


def _chance(*keys: Column) -> Column:
    """A number in [0, 1) that depends on ``keys`` alone."""
    return F.pmod(F.xxhash64(F.lit("mix"), *keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settled(doc: Column, taken: Column) -> Column:
    return F.array(F.struct(doc["row"].alias("row"), taken.cast("int").alias("extra")))


def _with_share(doc: Column, share: Column) -> Column:
    return F.struct(doc["name"].alias("name"), doc["row"].alias("row"), doc["size"].alias("size"), share.alias("share"))


def _meet(state: Column, new: Column) -> Column:
    """The open document of ``state`` and ``new`` exchange probability; one is settled, the other stays open."""
    old = state["open"]
    room_old, room_new = old["size"] * (1 - old["share"]), new["size"] * (1 - new["share"])
    has_old, has_new = old["size"] * old["share"], new["size"] * new["share"]
    to_old, to_new = F.least(room_old, has_new), F.least(has_old, room_new)
    old_gains = _chance(old["name"], new["name"]) * (to_old + to_new) < to_new

    def step(done: Column, still_open: Column) -> Column:
        return F.struct(still_open.alias("open"), F.concat(state["done"], done).alias("done"))

    return (F.when(old_gains & (room_old <= has_new),
                   step(_settled(old, F.lit(1)), _with_share(new, (has_new - room_old) / new["size"])))
            .when(old_gains, step(_settled(new, F.lit(0)), _with_share(old, (has_old + has_new) / old["size"])))
            .when(has_old <= room_new,
                  step(_settled(old, F.lit(0)), _with_share(new, (has_new + has_old) / new["size"])))
            .otherwise(step(_settled(new, F.lit(1)), _with_share(old, (has_old - room_new) / old["size"]))))


def _settle_groups(documents: DataFrame) -> DataFrame:
    """Settle all but one document of each (source, group), long ones first, so that a short one is left."""
    members = F.sort_array(F.collect_list(F.struct(
        (-F.col("size")).alias("longest"), F.xxhash64("name").alias("order"),
        F.struct("name", "row", "size", "share").alias("doc"))))["doc"]
    start = F.struct(F.col("docs")[0].alias("open"), F.slice(_settled(F.col("docs")[0], F.lit(0)), 1, 0).alias("done"))
    rest = F.slice("docs", 2, F.size("docs"))
    return (documents.groupBy("source", "group").agg(members.alias("docs"))
            .select("source", "group", F.aggregate(rest, start, _meet).alias("state"))
            .select("source", "group", "state.open", "state.done"))


def document_copies(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """How often to take each document so that every source comes to its target.

    ``sized`` has doc_id, source and size (words); ``targets`` has source,
    source_size and target.  Returns each row of ``sized`` with ``copies``, rows without
    a doc_id or with a repeated one included.  A
    document is taken floor(x) or floor(x) + 1 times, where x is its source's
    target over its size; documents without words count as floor(x).  A source
    misses its target by at most half of one document.  The same rows give the same
    copies on every run.
    """
    spread = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A row goes by its number, as doc_id may be null or repeated; chance goes by doc_id where there is one.
    rows = stored(sized.withColumn("row", F.monotonically_increasing_id()), "source-mix-rows")
    shares = rows.join(targets.select(F.col("source").alias("of"), "source_size", "target"),
                        F.col("source").eqNullSafe(F.col("of"))).select(
        rows["*"], F.coalesce("doc_id", "row").alias("name"), F.floor(spread).alias("whole"),
        (spread - F.floor(spread)).alias("share"))
    per_source = rows.groupBy("source").count()
    largest = per_source.agg(F.max("count")).first()[0] or 0
    groups = max(1, -(-largest // GROUP))
    mixing = (F.col("share") > 0) & (F.col("size") > 0)
    pending = shares.where(mixing).select(
        "source", F.pmod(F.xxhash64(F.lit("group"), "name"), F.lit(groups)).alias("group"),
        "name", "row", F.col("size").cast("double").alias("size"), "share")
    settled = shares.where(~mixing).select("row", F.lit(0).alias("extra"))
    while True:
        level = stored(_settle_groups(pending), "source-mix")
        settled = settled.unionByName(level.select(F.inline("done")).select("row", "extra"))
        if groups == 1:
            last = level.select("open.row", F.round("open.share").cast("int").alias("extra"))
            break
        groups = -(-groups // GROUP)
        pending = level.select("source", F.floor(F.col("group") / GROUP).alias("group"), "open.*")
    extra = settled.unionByName(last)
    return shares.join(extra, "row").select(*sized.columns, (F.col("whole") + F.col("extra")).cast("int").alias("copies"))
