"""First-seen surrogate keys, for all dimensions in one pass.

Rule, per dimension: an *allocation event* is the first line holding each
natural key, and, in dimensions keyed by e-mail, every line whose key is blank.
The i-th event in line order gets number i (plus the stored counter when key
assignment resumes).  A line gets the number of its key's first line; a blank
line gets 0, although its event used up a number.  This equals the running
counter of a sequential loader, but is computed with set operations:

* the first line of each key is a grouped ``min(seq)``, which Spark combines on
  the map side, so a key carried by a third of all lines costs no more than any
  other key;
* the events of all dimensions are ranked together by :func:`global_rank`, with
  no single-task sort;
* lines look up the ids of all their keys in one join.  Only a digest of each key and
  the line's number move there, and only the ids move back, not the lines with all
  their keys once for every dimension.  Adaptive execution splits frequent keys;
  blank and missing keys take no part.  A dimension with ``few`` keys, such as dates,
  is sent to the lines instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import global_rank


@dataclass(frozen=True)
class KeySpec:
    """A dimension's key expression on the line table and its blank policy.

    A NULL key means the line takes part in no event and gets a NULL id.  ``few``: the
    number of keys is bounded, however many lines there are.
    """

    dimension: str
    key: Column
    blank_is_zero: bool
    id_column: str
    few: bool = False


@dataclass
class KeyAssignment:
    """Result of key assignment.

    ``lines``: the input lines with one id column per dimension.
    ``new_keys``: (dimension, natural_key, id) for keys numbered in this run.
    ``counters``: (dimension, counter), the last number handed out, counting
    numbers used up by blank lines.
    """

    lines: DataFrame
    new_keys: DataFrame
    counters: DataFrame


def _nk(spec: KeySpec) -> str:
    return f"_nk_{spec.dimension}"


def _digest(dimension: str, key: str) -> Column:
    """12 bytes that stand for a dimension's key, however long it is."""
    return F.unhex(F.substring(F.md5(F.concat_ws(":", dimension, key).cast("binary")), 1, 24))


def assign_keys(lines: DataFrame, seq_col: str, specs: list[KeySpec],
                registry: DataFrame | None = None,
                counters: DataFrame | None = None,
                eligible: Column | None = None, line_col: str | None = None) -> KeyAssignment:
    """Assign first-seen ids by ``seq`` order for every dimension in ``specs``.

    ``line_col`` tells the lines apart, by default ``seq_col``.

    ``eligible`` selects the lines that allocate and receive ids (the others get
    NULL ids).  ``registry`` (dimension, natural_key, id) holds keys numbered by
    an earlier run; such keys keep their id and allocate nothing.  ``counters``
    (dimension, counter) makes new numbers continue above the earlier run's last.
    """
    spark = lines.sparkSession
    eligible = eligible if eligible is not None else F.lit(True)
    line_col = line_col or seq_col
    keyed = lines.select("*", *[F.when(eligible, s.key).alias(_nk(s)) for s in specs])

    long = keyed.select(F.col(seq_col).alias("seq"), F.col(line_col).alias("_line"), F.inline(F.array(*[
        F.struct(F.lit(s.dimension).alias("dimension"), F.lit(i).alias("spec"), F.col(_nk(s)).alias("nk"),
                 (F.lit(s.blank_is_zero) & (F.col(_nk(s)) == "")).alias("blank"))
        for i, s in enumerate(specs)]))).where(F.col("nk").isNotNull())

    candidates = long.where(~F.col("blank"))
    if registry is not None:
        reg = registry.select("dimension", F.col("natural_key").alias("nk")).distinct()
        candidates = candidates.join(reg, ["dimension", "nk"], "left_anti")
    firsts = candidates.groupBy("dimension", "nk").agg(F.min("seq").alias("ev_seq"))
    blanks = long.where(F.col("blank")).select(
        "dimension", F.lit(None).cast("string").alias("nk"), F.col("seq").alias("ev_seq"))
    ranked = global_rank(firsts.unionByName(blanks), ["ev_seq"], "ev_no", group_col="dimension")

    start_rows = {s.dimension: 0 for s in specs}
    if counters is not None:
        for r in counters.select("dimension", "counter").collect():
            if r["dimension"] in start_rows:
                start_rows[r["dimension"]] = int(r["counter"])
    start = F.create_map(*[x for d, v in start_rows.items() for x in (F.lit(d), F.lit(v))])
    ranked = ranked.withColumn("id", F.col("ev_no") + start[F.col("dimension")])

    new_keys = (ranked.where(F.col("nk").isNotNull())
                .select("dimension", F.col("nk").alias("natural_key"), "id"))
    # A dimension's counter ends where its last event's number does.
    started = spark.createDataFrame(list(start_rows.items()), "dimension string, start long")
    counters_out = (started.join(ranked.groupBy("dimension").agg(F.max("id").alias("last")), "dimension", "left")
                    .select("dimension", F.coalesce("last", "start").alias("counter")))

    maps = new_keys
    if registry is not None:
        maps = maps.unionByName(registry.select("dimension", "natural_key", F.col("id").cast("long")))
    ids = maps.select(_digest("dimension", "natural_key").alias("key"), "id")
    # Each id goes back to its line alone: a line's ids rarely meet before, and rows with room for all are wider.
    moved = [s.dimension for s in specs if not s.few]
    found = (long.where(~F.col("blank") & F.col("dimension").isin(moved)).select("_line", "spec", _digest("dimension", "nk").alias("key")).join(ids, "key")
             .select("_line", "spec", "id").repartition("_line").groupBy("_line").agg(*[
                 F.max(F.when(F.col("spec") == i, F.col("id"))).alias(f"_id_{s.dimension}") for i, s in enumerate(specs) if not s.few])) if moved else None

    # Blank keys are settled before the join, so that it moves no keys.
    for s in specs:
        if s.few:
            known = maps.where(F.col("dimension") == s.dimension).groupBy(F.col("natural_key").alias(f"_key_{s.dimension}")).agg(
                F.max("id").alias(f"_id_{s.dimension}"))
            keyed = keyed.join(F.broadcast(known), F.col(_nk(s)) == F.col(f"_key_{s.dimension}"), "left")
    few_ids = [f"_id_{s.dimension}" for s in specs if s.few]
    settled = keyed.select(*lines.columns, *few_ids, *[
        F.when(F.lit(s.blank_is_zero) & (F.col(_nk(s)) == ""), F.lit(0).cast("long")).alias(s.id_column) for s in specs])
    out = settled.join(found, F.col(line_col) == F.col("_line"), "left") if moved else settled
    out = out.select(
        *lines.columns, *[F.coalesce(s.id_column, f"_id_{s.dimension}").alias(s.id_column) for s in specs])
    return KeyAssignment(lines=out, new_keys=new_keys, counters=counters_out)
