"""Sample a corpus so that its tokens follow target shares by source, language and kind of text.

Iterative proportional fitting: the token weights of all combinations that occur are scaled in turn to
each target, until all hold together. They are brought to the wanted size of the sample; combinations
that hold no more than is wanted of them are taken whole, and the others make up for what they lack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.session import materialize

#: A combination wanted to this part or more is taken whole.
WHOLE = 0.999


def text_kind(text: Column) -> Column:
    """A coarse topic, for tables that have none: empty, table, note (under 1000 characters), article or long."""
    size = F.length(text)
    bars = size - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return (
        F.when(F.coalesce(F.trim(text), F.lit("")) == "", "empty").when(bars * 50 > size, "table")
        .when(size < 1000, "note").when(size < 10_000, "article").otherwise("long")
    )


def softened(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares for one column: its token shares to a ``power`` below 1, which lifts the small ones."""
    return shares(cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raw")), column)


def shares(raw: DataFrame, column: str) -> DataFrame:
    """``(column, share)``: the amounts ``raw`` divided by their sum."""
    total = raw.agg(F.sum("raw").alias("total"))
    return raw.join(F.broadcast(total)).select(column, (F.col("raw") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, limit: int = 50) -> DataFrame:
    """Add ``weight``: tokens of each cell after scaling to every target ``(column, share)``.

    ``cells`` has a row per combination, its ``tokens`` and, to go on from there, a ``weight``. Values without
    a target get weight zero. Each round scales to all targets and is written, so that its plan stays small. Ends
    with a round that found every share within ``tolerance`` of its target, relative to it, or after ``limit``
    rounds, as targets may contradict each other.
    """
    now = cells.withColumn("weight", F.col("weight" if "weight" in cells.columns else "tokens").cast("double"))
    for column, target in targets.items():
        now = now.join(target.select(column, F.col("share").alias(f"_{column}")), column, "left").fillna(0.0, [f"_{column}"])
    size = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    for _ in range(limit):
        now = now.withColumn("_off", F.lit(0.0))
        for column in targets:
            aim = F.col(f"_{column}")
            now = now.withColumn("_share", F.sum("weight").over(Window.partitionBy(column)) / size).withColumns({
                "_off": F.greatest("_off", F.abs(F.col("_share") - aim) / F.greatest(aim, F.lit(1e-9))),
                "weight": F.when(F.col("_share") > 0, F.col("weight") * aim / F.col("_share")).otherwise(0.0),
            })
        now = materialize(now.drop("_share"), cells.sparkSession, "cells")
        if (now.agg(F.max("_off")).first()[0] or 0.0) <= tolerance:
            break
    return now.drop("_off", *(f"_{c}" for c in targets))


def sampling_chances(cells: DataFrame, targets: dict[str, DataFrame], tokens: float) -> DataFrame:
    """Add ``chance``: the part of each cell to take for a sample of so many ``tokens`` that follows the targets.

    Cells that hold no more than is wanted are taken whole. The others are scaled again to what is then left
    of the targets, until none is wanted more than whole.
    """
    names, there = list(targets), float(cells.agg(F.sum("tokens")).first()[0] or 0)
    if tokens >= there:
        return cells.withColumn("chance", F.lit(1.0))
    free, done = cells, None
    while True:
        aim = F.col("weight") * F.lit(tokens / there)
        raked = rake(free, targets).withColumn("chance", aim / F.col("tokens"))
        whole = raked.filter(F.col("chance") >= WHOLE)
        taken = whole.agg(F.sum("tokens")).first()[0]
        free = raked.filter(F.col("chance") < WHOLE)
        if taken is None or free.isEmpty():
            last = raked.withColumn("chance", F.least("chance", F.lit(1.0)))
            return (last if done is None else done.unionByName(last)).select(*names, "tokens", "chance")
        whole = whole.withColumn("chance", F.lit(1.0))
        done = whole if done is None else done.unionByName(whole)
        unmet = F.col("chance") < WHOLE
        lack = F.when(unmet, aim).otherwise(F.greatest(aim - F.col("tokens"), F.lit(0.0)))
        targets = {
            c: shares(raked.groupBy(c).agg(F.sum(lack).alias("raw"), F.max(unmet).alias("open")).filter("open"), c) for c in names
        }
        tokens, there = tokens - taken, there - taken


def sample_to_targets(
    docs: DataFrame, by: Sequence[str] = ("source", "lang"), topic: Column | None = None, power: float = 0.7, seed: int = 42,
    tokens: int | None = None,
) -> DataFrame:
    """Sample about ``tokens`` words of ``docs`` (by default half of them) to softened token shares of the
    columns ``by`` and of a topic.

    Every document's chance is the part wanted of its combination; see ``sampling_chances``. No document is
    taken twice. The draw is a hash of ``doc_id`` and ``seed``: rows that share an id and a combination are
    kept or left together. Nulls in the columns are a value of their own; texts without words hold no tokens
    and are never drawn. Returns the columns of ``docs`` and ``chance``.
    """
    names = [f"_by{i}" for i in range(len(by))] + ["_topic"]
    text = F.coalesce("text", F.lit(""))
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in by] + [text_kind(text) if topic is None else F.coalesce(topic, F.lit("(none)"))]
    words = F.size(F.filter(F.split(text, r"\s+"), lambda x: x != "")).cast("long")
    marked = docs.select("*", *(c.alias(n) for c, n in zip(columns, names, strict=True)))
    cells = materialize(
        marked.select(*names, words.alias("tokens")).groupBy(*names).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"),
        docs.sparkSession, "cells",
    )
    size = (cells.agg(F.sum("tokens")).first()[0] or 0) / 2 if tokens is None else tokens
    chances = sampling_chances(cells, {n: softened(cells, n, power) for n in names}, size).select(*names, "chance")
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    kept = marked.drop("chance").join(chances, names).filter((draw < F.col("chance")) & (F.length(F.trim(text)) > 0))
    return kept.select(*(c for c in docs.columns if c != "chance"), "chance")
