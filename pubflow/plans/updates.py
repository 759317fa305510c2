"""Area change log jobs.

The log ``area_updates`` holds curated changes of conference paper areas.
Rows can be delivered twice (copies share ``update_id``), arrive late, and
carry invalid values. A valid change is a distinct row whose area is null
or exactly one of the five area values. Per paper key the change with the
greatest ``changed_at`` wins, ties by greatest ``update_id``; arrival time
never matters for the winner. Because "greatest" is commutative and
idempotent, winners can be computed with one map-side-combined
aggregation and merged incrementally (see ``streaming.area_changes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubflow.functions.areas import VALID_AREAS, Taxonomy
from pubflow.operators.prefix import max_before, min_before
from pubflow.plans.areas import INPROC_COLUMNS, assign_area
from pubflow.plans.sqlparts import VALID_CHANGES_CTE
from pubflow.sources.writers import write_new_table

CHANGE_COLUMNS = ["update_id", "pubkey", "area", "changed_at", "received_at", "changed_by"]

# Width of the arrival-time buckets used to spread a busy key: one hour, in microseconds.
ARRIVAL_BUCKET_US = 3_600_000_000


def is_valid_area(area) -> F.Column:
    return area.isNull() | area.isin(VALID_AREAS)


def distinct_changes(area_updates: DataFrame) -> DataFrame:
    """One row per change: copies of a delivery share ``update_id`` and are identical."""
    return area_updates.select(*CHANGE_COLUMNS).dropDuplicates(["update_id"])


def valid_changes(area_updates: DataFrame) -> DataFrame:
    return distinct_changes(area_updates).where(is_valid_area(F.col("area")))


def rejected_area_updates(area_updates: DataFrame) -> DataFrame:
    """Distinct changes whose area is present but not a valid area value."""
    return distinct_changes(area_updates).where(~is_valid_area(F.col("area")))


REJECTED_AREA_UPDATES_SQL = """
SELECT DISTINCT update_id, pubkey, area, changed_at, received_at, changed_by FROM area_updates
WHERE area IS NOT NULL AND area NOT IN ('Database', 'Theory', 'Systems', 'ML-AI', 'UNKNOWN')
"""


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per pubkey, the valid change with greatest (changed_at, update_id) and the number of changes.

    ``max`` over a struct compares its fields in order and combines
    map-side, so a key with many changes never gathers in one task.
    """
    win = F.max(F.struct("changed_at", "update_id", "area")).alias("w")
    return changes.groupBy("pubkey").agg(win, F.count(F.lit(1)).alias("changes")).select(
        "pubkey", F.col("w.update_id").alias("update_id"), F.col("w.area").alias("area"),
        F.col("w.changed_at").alias("changed_at"), "changes",
    )


def latest_area_changes(area_updates: DataFrame) -> DataFrame:
    """The winning valid change per paper key, with the key's number of valid changes."""
    return winning_changes(valid_changes(area_updates))


LATEST_AREA_CHANGES_SQL = "WITH" + VALID_CHANGES_CTE + """
SELECT pubkey, update_id, area, changed_at, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY pubkey ORDER BY changed_at DESC, update_id DESC) AS rn,
         count(*) OVER (PARTITION BY pubkey) AS changes
  FROM valid
) WHERE rn = 1
"""


def late_area_updates(area_updates: DataFrame, bucket_us: int = ARRIVAL_BUCKET_US) -> DataFrame:
    """Valid changes that arrived after a newer change to the same key had arrived.

    Lateness is a running maximum of ``changed_at`` along arrival order,
    computed per (key, arrival bucket). ``overtaken_by`` is a dominance
    query: the least ``update_id`` among the key's changes with a greater
    ``changed_at`` and a smaller ``received_at``. The values above a late
    change's ``changed_at`` split into at most one aligned power-of-two
    range per bit of the 64-bit time (see ``newer_ranges``); every change
    is a point in the one range per bit that holds it. Per (key, bit,
    range) a bucketed running minimum of ``update_id`` along arrival then
    answers the query for that range, and the least answer over the
    ranges is the result. Only changes newer than the key's oldest late
    change and received before its last one become points. No pairs of
    changes are formed, so the work is linear in the log times the number
    of bits, and a key with very many changes is spread over its ranges
    and arrival buckets.
    """
    v = valid_changes(area_updates).select(
        "update_id", "pubkey", "changed_at", "received_at",
        F.unix_micros("received_at").alias("r_us"), F.unix_micros("changed_at").alias("c_us"),
    )
    flagged = max_before(v, ["pubkey"], "r_us", "c_us", bucket_us, "newest_before")
    late = flagged.where(F.col("newest_before") > F.col("c_us")).drop("newest_before")

    levels = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("level")
    # Only changes that can overtake some late change of their key become points.
    need = late.groupBy("pubkey").agg(F.min("c_us").alias("__cmin"), F.max("r_us").alias("__rmax"))
    candidates = v.join(need, "pubkey", "inner").where((F.col("c_us") > F.col("__cmin")) & (F.col("r_us") < F.col("__rmax")))
    points = candidates.select(
        "pubkey", "r_us", F.col("update_id").alias("__id"), F.lit(None).cast("bigint").alias("__q"),
        unsigned_order(F.col("c_us")).alias("__s"), levels,
    ).withColumn("__node", F.call_function("shiftrightunsigned", F.col("__s"), F.col("level")))
    none = F.lit(None)
    points = points.select("*", none.cast("timestamp").alias("changed_at"), none.cast("timestamp").alias("received_at"))
    queries = late.select(
        "pubkey", "r_us", F.lit(None).cast("bigint").alias("__id"), F.col("update_id").alias("__q"),
        unsigned_order(F.col("c_us")).alias("__s"), "changed_at", "received_at", levels,
    ).withColumn("__node", newer_ranges("__s", "level")).where(F.col("__node").isNotNull())
    both = points.unionByName(queries).drop("__s")
    answered = min_before(both, ["pubkey", "level", "__node"], "r_us", "__id", bucket_us, "__least")
    asked = answered.where(F.col("__q").isNotNull()).withColumnRenamed("__q", "update_id")
    return asked.groupBy("update_id", "pubkey", "changed_at", "received_at").agg(F.min("__least").alias("overtaken_by"))


def unsigned_order(micros: F.Column) -> F.Column:
    """Signed microseconds as 64-bit patterns whose unsigned order is the time order (sign bit flipped)."""
    return micros.bitwiseXOR(F.lit(-(1 << 63)).cast("bigint"))


def newer_ranges(offset: str, level: str) -> F.Column:
    """The aligned range at ``level`` holding only values above ``offset``, or null.

    Values are unsigned 64-bit patterns. Writing ``offset >>> level`` as p,
    the range of values ``v`` with ``v >>> level == p + 1`` lies entirely
    above ``offset`` when p is even; over the 64 levels these ranges
    partition the values above ``offset``.
    """
    p = F.call_function("shiftrightunsigned", F.col(offset), F.col(level))
    return F.when(p.bitwiseAND(F.lit(1)) == 0, p + 1)


LATE_AREA_UPDATES_SQL = "WITH" + VALID_CHANGES_CTE + """
SELECT x.update_id, x.pubkey, x.changed_at, x.received_at, min(y.update_id) AS overtaken_by
FROM valid x JOIN valid y ON x.pubkey = y.pubkey AND y.changed_at > x.changed_at AND y.received_at < x.received_at
GROUP BY 1, 2, 3, 4
"""


def unmatched_area_updates(area_updates: DataFrame, inproceedings: DataFrame, articles: DataFrame) -> DataFrame:
    """Valid changes whose key is not a conference paper, flagged when it is a journal paper."""
    v = valid_changes(area_updates).select("update_id", "pubkey", "area", "changed_at")
    inp = inproceedings.select(F.col("_id").alias("pubkey"))
    art = articles.select(F.col("_id").alias("pubkey"), F.lit(True).alias("in_articles"))
    unknown = v.join(inp, "pubkey", "left_anti")
    return unknown.join(art, "pubkey", "left").select(
        "update_id", "pubkey", "area", "changed_at", F.coalesce("in_articles", F.lit(False)).alias("in_articles")
    )


UNMATCHED_AREA_UPDATES_SQL = "WITH" + VALID_CHANGES_CTE + """
SELECT update_id, pubkey, area, changed_at, pubkey IN (SELECT _id FROM article_docs) AS in_articles
FROM valid WHERE pubkey NOT IN (SELECT _id FROM inproc_docs)
"""


def curator_activity(area_updates: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Per curator: rows, distinct changes, valid, invalid and unmatched changes, first and last change."""
    raw = area_updates.groupBy("changed_by").agg(F.count(F.lit(1)).alias("rows"))
    inp = inproceedings.select(F.col("_id").alias("pubkey"), F.lit(True).alias("known"))
    d = distinct_changes(area_updates).withColumn("valid", is_valid_area(F.col("area")))
    d = d.join(inp, "pubkey", "left")
    per = d.groupBy("changed_by").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid") & F.col("known").isNull()).alias("unmatched"),
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
    )
    return raw.join(per, "changed_by", "inner").select(
        "changed_by", "rows", "changes", "valid", "invalid", "unmatched", "first_change", "last_change"
    )


CURATOR_ACTIVITY_SQL = """
WITH r AS (SELECT changed_by, count(*) AS rows FROM area_updates GROUP BY 1),
d AS (SELECT DISTINCT * FROM area_updates),
f AS (SELECT *, (area IS NULL OR area IN ('Database', 'Theory', 'Systems', 'ML-AI', 'UNKNOWN')) AS ok,
             pubkey IN (SELECT _id FROM inproc_docs) AS known FROM d)
SELECT r.changed_by, r.rows, count(*) AS changes, count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE NOT ok) AS invalid, count(*) FILTER (WHERE ok AND NOT known) AS unmatched,
       min(changed_at) AS first_change, max(changed_at) AS last_change
FROM f JOIN r ON f.changed_by = r.changed_by GROUP BY r.changed_by, r.rows
"""


# Relative rank accuracy of the delay percentiles: a rank error of at most 1/10,000 of a curator's changes.
DELAY_PERCENTILE_ACCURACY = 10_000


def curator_delays(area_updates: DataFrame, accuracy: int = DELAY_PERCENTILE_ACCURACY) -> DataFrame:
    """Per curator, how long their valid changes took to arrive, in seconds.

    The delay of a change is ``received_at - changed_at``. Median and 90th
    percentile come from a mergeable quantile sketch, combined map-side and
    bounded in size, so a curator with a large share of all changes never
    holds their delays in one task; with fewer changes than ``accuracy``
    they are exact values of the data.
    """
    d = valid_changes(area_updates).select(
        "changed_by", ((F.unix_micros("received_at") - F.unix_micros("changed_at")) / 1e6).alias("delay")
    ).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return d.groupBy("changed_by").agg(
        F.count(F.lit(1)).alias("changes"), F.avg("delay").alias("avg_delay_s"), q.alias("q"),
        F.max("delay").alias("max_delay_s"), F.count_if(F.col("delay") < 0).alias("before_change"),
    ).select(
        "changed_by", "changes", "avg_delay_s", F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p90_delay_s"),
        "max_delay_s", "before_change",
    )


def merge_area_changes(tagged: DataFrame, winners: DataFrame) -> DataFrame:
    """Conference rows with the winning change's area (null included) where one exists.

    Unknown keys add no row: the change set is left-joined to the table.
    """
    w = winners.select(F.col("pubkey").alias("_id"), F.col("area").alias("__new"), F.lit(True).alias("__hit"))
    merged = tagged.join(w, "_id", "left")
    return merged.withColumn("area", F.when(F.col("__hit"), F.col("__new")).otherwise(F.col("area"))).select(*INPROC_COLUMNS)


def apply_area_updates(inproceedings: DataFrame, taxonomy: Taxonomy, area_updates: DataFrame) -> DataFrame:
    """Taxonomy-tagged conference papers with the change log merged in by key."""
    return merge_area_changes(assign_area(inproceedings, taxonomy), latest_area_changes(area_updates))


APPLY_AREA_UPDATES_SQL = "WITH" + VALID_CHANGES_CTE + """,
w AS (SELECT pubkey, area FROM (
  SELECT *, row_number() OVER (PARTITION BY pubkey ORDER BY changed_at DESC, update_id DESC) AS rn FROM valid
) WHERE rn = 1)
SELECT i._id, i.title, i.authors, i.booktitle, i.year,
       CASE WHEN w.pubkey IS NOT NULL THEN w.area ELSE coalesce(v.area, 'UNKNOWN') END AS area
FROM inproc_docs i LEFT JOIN venue_areas v ON i.booktitle = v.venue LEFT JOIN w ON w.pubkey = i._id
"""


#: Width of the change-time buckets that spread a busy paper's history: 30 days, in microseconds.
HISTORY_BUCKET_US = 30 * 24 * ARRIVAL_BUCKET_US


def area_history(inproceedings: DataFrame, taxonomy: Taxonomy, area_updates: DataFrame, bucket_us: int = HISTORY_BUCKET_US) -> DataFrame:
    """Which area each conference paper had when: ``_id, area, valid_from, valid_to``.

    A paper starts with its taxonomy area, and each valid change holds from its
    ``changed_at`` on; of several at one time the greatest ``update_id`` counts.
    A change to the area already held starts no period. The first period has no
    ``valid_from`` and the last no ``valid_to``.

    The previous and the next change are looked up per paper and stretch of time,
    so a paper with very many changes is spread over several tasks.
    """
    changes = valid_changes(area_updates).groupBy("pubkey", "changed_at").agg(F.max_by("area", "update_id").alias("area"))
    timed = changes.select("pubkey", "changed_at", "area", F.unix_micros("changed_at").alias("at"))
    start = assign_area(inproceedings, taxonomy).select("_id", F.col("area").alias("first_area"))

    # A struct orders by its first field, so the greatest earlier one is the previous change.
    state = timed.withColumn("state", F.struct("at", "area"))
    previous = max_before(state, ["pubkey"], "at", "state", bucket_us, "before").join(start, F.col("pubkey") == F.col("_id"))
    held = F.when(F.col("before").isNull(), F.col("first_area")).otherwise(F.col("before.area"))
    begun = previous.where(~F.col("area").eqNullSafe(held)).select("_id", "area", "changed_at", "at")

    back = begun.withColumn("back", -F.col("at"))
    later = min_before(back, ["_id"], "back", "at", bucket_us, "until")
    first = begun.groupBy("_id").agg(F.min("changed_at").alias("until"))
    unchanged = start.join(first, "_id", "left").select(
        "_id", F.col("first_area").alias("area"), F.lit(None).cast("timestamp").alias("valid_from"), F.col("until").alias("valid_to")
    )
    return unchanged.unionByName(later.select(
        "_id", "area", F.col("changed_at").alias("valid_from"), F.timestamp_micros("until").alias("valid_to")
    ))


AREA_HISTORY_SQL = "WITH" + VALID_CHANGES_CTE + """,
points AS (
  SELECT _id, coalesce(v.area, 'UNKNOWN') AS area, CAST(NULL AS TIMESTAMP) AS valid_from
  FROM inproc_docs i LEFT JOIN venue_areas v ON i.booktitle = v.venue
  UNION ALL
  SELECT pubkey, arg_max(struct_pack(area := area), update_id).area, changed_at
  FROM valid WHERE pubkey IN (SELECT _id FROM inproc_docs) GROUP BY pubkey, changed_at
),
before AS (
  SELECT *, row_number() OVER w AS n, lag(area) OVER w AS held FROM points
  WINDOW w AS (PARTITION BY _id ORDER BY valid_from NULLS FIRST)
)
SELECT _id, area, valid_from, lead(valid_from) OVER (PARTITION BY _id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM before WHERE n = 1 OR area IS DISTINCT FROM held
"""


def write_area_updates(
    inproceedings: DataFrame, taxonomy: Taxonomy, area_updates: DataFrame, articles: DataFrame,
    table_path: str, quarantine_path: str, unmatched_path: str,
) -> str:
    """Write the merged table, the quarantined invalid changes and the changes for unknown keys."""
    write_new_table(rejected_area_updates(area_updates), quarantine_path)
    write_new_table(unmatched_area_updates(area_updates, inproceedings, articles), unmatched_path)
    return write_new_table(apply_area_updates(inproceedings, taxonomy, area_updates), table_path)
