"""Quality gates and the failure log.

Each gate is one grouped aggregation per module file that yields a 0/1
``fails`` column.  The failure log then lines every candidate survey up with
the gates of its files (small per-file tables, broadcast after a size check)
and names the first check it fails, so one bad survey never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.expr import weighted_share
from ..operators import catalog as C
from ..operators import conform, derive, household
from ..sources.tables import Tables
from . import catalog as CP
from . import households as HP
from . import indicators as IP
from . import persons as P

# Checks in the order a survey meets them; a failing survey is logged with the first.
CHECK_ORDER = (
    "registered", "spat_missing", "interview_month", "module_missing", "bad_value", "duplicate_pid", "person_headcount",
    "duplicate_hhid", "household_headcount", "h3_missing", "duplicate_survey",
)

# Standard errors between a headcount and the official rate beyond which they differ (95 percent confidence).
CONFIDENCE = 1.96


def month_gate(area: DataFrame, limit: float = K.MISSING_MONTH_LIMIT) -> DataFrame:
    g = area.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("int_month").isNull()).alias("missing"))
    g = g.withColumn("share", F.col("missing") / F.col("n"))
    return g.withColumn("fails", (F.col("share") > F.lit(limit)).cast("int"))


def repeat_gate(rows: DataFrame, key: str, count_name: str, dup_name: str) -> DataFrame:
    """Per file: rows counted, key values occurring more than once, and 0/1 ``fails``.

    Two aggregations: per (file, key), then per file; both combine partially
    before the shuffle, so a repeated key never gathers its rows in one task.
    """
    per_key = rows.groupBy("source_file", key).agg(F.count(F.lit(1)).alias("_c"))
    g = per_key.groupBy("source_file").agg(
        F.sum("_c").alias(count_name), F.count_if(F.col("_c") > 1).alias(dup_name))
    return g.withColumn("fails", (F.col(dup_name) > 0).cast("int"))


def person_gate(area_joined: DataFrame) -> DataFrame:
    return repeat_gate(area_joined, "pid", "rows", "dup_pids")


def household_gate(households: DataFrame) -> DataFrame:
    return repeat_gate(households, "hhid", "households", "dup_hhids")


def official_national(official: DataFrame, line: float = K.OFFICIAL_LINE, level: str = K.OFFICIAL_LEVEL) -> DataFrame:
    return (
        official.filter((F.col("poverty_line") == F.lit(line)) & (F.col("reporting_level") == F.lit(level)))
        .select("code", "year", F.col("headcount").alias("official")).distinct()
    )


def reconcile(person_rates: DataFrame, household_rates: DataFrame, official: DataFrame,
              digits: int = K.HEADCOUNT_DIGITS, tolerance: float | None = None, errors: DataFrame | None = None) -> DataFrame:
    """Person- and household-level headcounts against the official rate.

    By default both are rounded half to even and must be equal.  With ``tolerance`` they may be that far apart instead.
    ``errors`` (source_file, std_error) adds the sampling error: a gap within its 95 percent margin passes too.
    """
    hh = household_rates.select("source_file", F.struct(F.lit("hh").alias("level"), F.col("headcount").alias("rate")).alias("_hh"))
    ind = F.struct(F.lit("ind").alias("level"), F.col("headcount").alias("rate"))
    rates = person_rates.join(hh, "source_file", "left").select(
        "source_file", "code", "year", F.inline(F.array_compact(F.array(ind, "_hh"))))
    off = official_national(official).withColumn("_has", F.lit(True))
    out = rates.join(off, ["code", "year"], "left")
    gap = F.abs(F.col("rate") - F.col("official"))
    differs = F.bround(F.col("rate"), digits) != F.bround(F.col("official"), digits) if tolerance is None else gap > tolerance
    if errors is not None:
        out = out.join(errors.select("source_file", "std_error"), "source_file", "left")
        differs = differs & (gap > CONFIDENCE * F.coalesce("std_error", F.lit(0.0)))
    fails = (
        F.when(F.col("_has").isNull(), F.lit(0))
        .when(F.col("rate").isNull() | F.col("official").isNull(), F.lit(1))
        .when(differs, F.lit(1)).otherwise(F.lit(0))
    )
    return out.select("source_file", "level", "rate", "official", fails.alias("fails"), F.col("_has").isNotNull().alias("has_official"))


def failure_table(candidates: DataFrame, registered: DataFrame, resolved: DataFrame, month: DataFrame,
                  persons_g: DataFrame, reconciled: DataFrame, households_g: DataFrame,
                  cells: DataFrame, misfits: DataFrame | None = None) -> DataFrame:
    """One row per candidate stem with every check's outcome and the first failing check.

    A stem listed more than once is judged by its first row in run order: country, year, file name, then code,
    survey year and name, NULL first.  All inputs are per-survey or per-file tables, bounded by the number of files.
    ``misfits`` has the stem of each survey with a value that its column's type cannot hold, and that ``column_name``.
    """
    run_order = F.struct("country", F.col("year").alias("cat_year"), "file_name", F.col("country_code").alias("code"),
                         F.col("survey_year").alias("year"), F.col("survey_acronym").alias("survname"))
    cand = candidates.groupBy("stem").agg(F.min(run_order).alias("_c")).select("stem", "_c.*")
    reg = registered.groupBy("stem", "code", "year").agg(F.max("registered").alias("_registered"))
    res = resolved.groupBy("stem").agg(F.first("spat_file", ignorenulls=True).alias("spat_file"),
                                       F.first("person_file", ignorenulls=True).alias("person_file"))
    df = cand.join(reg, ["stem", "code", "year"], "left").join(res, "stem", "left")
    month_f = month.select(F.col("source_file").alias("spat_file"), F.col("fails").alias("_month"))
    pid_f = persons_g.select(F.col("source_file").alias("person_file"), F.col("fails").alias("_pid"),
                             F.col("rows").alias("ind_obs"))
    rec = reconciled.groupBy("source_file").agg(
        F.max(F.when(F.col("level") == "ind", F.col("fails"))).alias("_ind"),
        F.max(F.when(F.col("level") == "hh", F.col("fails"))).alias("_hh"),
    ).withColumnRenamed("source_file", "person_file")
    hh_f = households_g.select(F.col("source_file").alias("person_file"), F.col("fails").alias("_hhid"),
                               F.col("households").alias("hh_obs"))
    cells_f = cells.select("code", "year", F.col("status").alias("_cells"))
    df = (
        df.join(month_f, "spat_file", "left").join(pid_f, "person_file", "left").join(rec, "person_file", "left")
        .join(hh_f, "person_file", "left").join(cells_f, ["code", "year"], "left")
    )
    df = df.withColumn("column_name", F.lit(None).cast("string")) if misfits is None else df.join(misfits, "stem", "left")
    tests = [
        ("registered", F.col("_registered") == 1, F.lit("registered earlier from the GMD source")),
        ("spat_missing", F.col("spat_file").isNull(), F.lit("no area module rows")),
        ("interview_month", F.col("_month") == 1, F.lit("more than half the area rows lack an interview month")),
        ("module_missing", F.col("person_file").isNull(), F.lit("neither ALL nor GPWG person module")),
        ("bad_value", F.col("column_name").isNotNull(), F.concat(F.lit("a value of the wrong type in "), F.col("column_name"))),
        ("duplicate_pid", F.col("_pid") == 1, F.lit("a person id occurs more than once")),
        ("person_headcount", F.col("_ind") == 1, F.lit("person headcount differs from the official rate")),
        ("duplicate_hhid", F.col("_hhid") == 1, F.lit("a household id has more than one household row")),
        ("household_headcount", F.col("_hh") == 1, F.lit("household headcount differs from the official rate")),
        ("h3_missing", F.coalesce(F.col("_cells"), F.lit("missing")) != "ok",
         F.concat(F.lit("cell files: "), F.coalesce(F.col("_cells"), F.lit("missing")))),
    ]
    first = detail = None
    for name, test, text in tests:
        hit = F.coalesce(test, F.lit(False))
        first = F.when(hit, F.lit(name)) if first is None else first.when(hit, F.lit(name))
        detail = F.when(hit, text) if detail is None else detail.when(hit, text)
    df = df.withColumn("_first", first).withColumn("_detail", detail)
    order = Window.partitionBy("code", "year").orderBy("country", "cat_year", "file_name", "survname", "stem")
    passing = F.col("_first").isNull()
    df = df.withColumn("_rank", F.sum(passing.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    dup = passing & (F.coalesce(F.col("_rank"), F.lit(0)) > 0)
    df = df.withColumn("check", F.when(dup, F.lit("duplicate_survey")).otherwise(F.col("_first")))
    df = df.withColumn("detail", F.when(dup, F.lit("an earlier survey of this country and year passed"))
                       .otherwise(F.col("_detail")))
    return df.select(F.col("stem").alias("sid"), "code", "year", "survname", "check", "detail", "spat_file",
                     "person_file", "ind_obs", "hh_obs", "country", "cat_year", "file_name")


class SurveyChecks:
    """Per-file tables of a survey run, built once and shared by the log and the outputs."""

    def __init__(self, t: Tables, persons_complete: DataFrame | None = None, registry: DataFrame | None = None,
                 misfits: DataFrame | None = None, households: DataFrame | None = None):
        self.t = t
        self.misfits = misfits
        self.latest = CP.latest(t)
        self.resolved = CP.resolved(t)
        registry = t.survey_registry if registry is None else registry
        self.registered = C.registered_flags(self.latest, registry)
        complete = P.complete(t) if persons_complete is None else persons_complete
        self.complete = complete
        self.area_joined = conform.attach_area(complete, conform.trim_area(t.area_module))
        self.households = household.rollup(complete) if households is None else households
        self.month = month_gate(t.area_module)
        self.persons_g = person_gate(self.area_joined)
        self.households_g = household_gate(self.households)
        flagged = derive.poverty_flags(derive.welfare_ppp(derive.attach_price_factors(complete, t.price_factors)))
        person_rates = flagged.groupBy("source_file").agg(
            F.max("code").alias("code"), F.max("year").alias("year"),
            weighted_share(F.col(K.HEADLINE_LINE), F.col("weight")).alias("headcount"))
        hh_out = household.outcomes(self.households, t.price_factors)
        hh_rates = hh_out.groupBy("source_file").agg(
            weighted_share(F.col(K.HEADLINE_LINE), F.col("weight")).alias("headcount"))
        self.reconciled = reconcile(person_rates, hh_rates, t.official_rates)
        surveys = self.latest.select(F.col("country_code").alias("code"), F.col("survey_year").alias("year")).distinct()
        self.cells = C.match_cell_files(surveys, t.h3_cells)

    def table(self) -> DataFrame:
        return failure_table(self.latest, self.registered, self.resolved, self.month, self.persons_g,
                             self.reconciled, self.households_g, self.cells, self.misfits)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def interview_month_gate(spark: SparkSession, root: str) -> DataFrame:
    """Area files where more than half the rows lack an interview month."""
    return month_gate(Tables(spark, root).area_module)


def duplicate_person_gate(spark: SparkSession, root: str) -> DataFrame:
    """Person files where a person id repeats after the area join."""
    return person_gate(P.with_area(Tables(spark, root)))


def duplicate_household_gate(spark: SparkSession, root: str) -> DataFrame:
    """Person files whose roll-up gives one household id more than one row."""
    return household_gate(HP.rolled_up(Tables(spark, root)))


def _reconciled(t: Tables) -> DataFrame:
    return reconcile(IP.person_headcounts(t), IP.household_headcounts(t), t.official_rates)


def official_rate_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Person and household $3.00 headcounts against the published national rate."""
    return _reconciled(Tables(spark, root)).drop("has_official")


def official_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded gaps between the headcounts and the published national rate."""
    df = _reconciled(Tables(spark, root)).filter(F.col("has_official"))
    gap = F.col("rate") - F.col("official")
    return df.select("source_file", "level", "rate", "official", gap.alias("gap"), F.abs(gap).alias("abs_gap"))


def survey_failure_log(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate survey a run skips, with the first check it fails."""
    log = SurveyChecks(Tables(spark, root)).table()
    return log.filter(F.col("check").isNotNull()).select("sid", "code", "year", "survname", "check", "detail")


def failed_checks(spark: SparkSession, root: str) -> DataFrame:
    """The failure log without its free text: the first check each skipped survey fails."""
    return survey_failure_log(spark, root).drop("detail")


# ---------------------------------------------------------------------------
# The same results stated in SQL, for the tests
# ---------------------------------------------------------------------------

INTERVIEW_MONTH_GATE_SQL = """
SELECT source_file, count(*) AS n, count(*) FILTER (WHERE int_month IS NULL) AS missing,
  count(*) FILTER (WHERE int_month IS NULL) / count(*) AS share,
  CAST(count(*) FILTER (WHERE int_month IS NULL) / count(*) > 0.5 AS INTEGER) AS fails
FROM area_module GROUP BY source_file"""

DUPLICATE_PERSON_GATE_SQL = "WITH" + P.HARMONISED_PERSONS_CTE + """,
joined AS (
  SELECT p.source_file, p.pid FROM complete p
  LEFT JOIN area_module a ON a.source_file = p.sid || 'SPAT.dta' AND a.hhid = p.hhid
),
per_pid AS (SELECT source_file, pid, count(*) AS c FROM joined GROUP BY source_file, pid)
SELECT source_file, sum(c) AS rows, count(*) FILTER (WHERE c > 1) AS dup_pids,
  CAST(count(*) FILTER (WHERE c > 1) > 0 AS INTEGER) AS fails
FROM per_pid GROUP BY source_file"""

DUPLICATE_HOUSEHOLD_GATE_SQL = "WITH" + HP.HOUSEHOLDS_CTE + """,
per_hhid AS (SELECT source_file, hhid, count(*) AS c FROM households GROUP BY source_file, hhid)
SELECT source_file, sum(c) AS households, count(*) FILTER (WHERE c > 1) AS dup_hhids,
  CAST(count(*) FILTER (WHERE c > 1) > 0 AS INTEGER) AS fails
FROM per_hhid GROUP BY source_file"""

RECONCILED_CTE = IP.BOTH_RATES_CTE + """,
official AS (
  SELECT DISTINCT code, year, headcount AS official FROM official_rates
  WHERE poverty_line = 3.0 AND reporting_level = 'national'
),
levels AS (
  SELECT source_file, code, year, 'ind' AS level, headcount AS rate FROM person_rates
  UNION ALL
  SELECT h.source_file, p.code, p.year, 'hh' AS level, h.headcount AS rate
  FROM household_rates h JOIN person_rates p ON p.source_file = h.source_file
),
reconciled AS (
  SELECT l.source_file, l.level, l.rate, o.official, o.code IS NOT NULL AS has_official,
    CASE WHEN o.code IS NULL THEN 0 WHEN l.rate IS NULL OR o.official IS NULL THEN 1
         WHEN round_even(l.rate, 1) <> round_even(o.official, 1) THEN 1 ELSE 0 END AS fails
  FROM levels l LEFT JOIN official o ON o.code = l.code AND o.year = l.year
)"""

OFFICIAL_RATE_RECONCILIATION_SQL = "WITH" + RECONCILED_CTE + """
SELECT source_file, level, rate, official, fails FROM reconciled"""

OFFICIAL_RATE_GAPS_SQL = "WITH" + RECONCILED_CTE + """
SELECT source_file, level, rate, official, rate - official AS gap, abs(rate - official) AS abs_gap
FROM reconciled WHERE has_official"""

# The failure log without its free-text detail column: the first failing check of each candidate.
FAILED_CHECKS_SQL = "WITH" + CP.RESOLVED_MODULES_CTE + CP.REGISTERED_BODY + CP.CELL_MATCHES_BODY + "," + \
    RECONCILED_CTE + """,
month_gate AS (
  SELECT source_file, CAST(count(*) FILTER (WHERE int_month IS NULL) / count(*) > 0.5 AS INTEGER) AS fails
  FROM area_module GROUP BY source_file
),
pid_gate AS (
  SELECT source_file, CAST(count(*) FILTER (WHERE c > 1) > 0 AS INTEGER) AS fails FROM (
    SELECT p.source_file, p.pid, count(*) AS c FROM complete p
    LEFT JOIN area_module a ON a.source_file = p.sid || 'SPAT.dta' AND a.hhid = p.hhid
    GROUP BY p.source_file, p.pid)
  GROUP BY source_file
),
hhid_gate AS (
  SELECT source_file, CAST(count(*) FILTER (WHERE c > 1) > 0 AS INTEGER) AS fails
  FROM (SELECT source_file, hhid, count(*) AS c FROM households GROUP BY source_file, hhid) GROUP BY source_file
),
cand AS (
  SELECT stem, country, year AS cat_year, file_name, country_code AS code, survey_year AS year, survey_acronym AS survname
  FROM latest QUALIFY row_number() OVER (PARTITION BY stem ORDER BY country NULLS FIRST, year NULLS FIRST,
    file_name NULLS FIRST, country_code NULLS FIRST, survey_year NULLS FIRST, survey_acronym NULLS FIRST) = 1
),
checked AS (
  SELECT c.*,
    CASE WHEN reg.registered = 1 THEN 'registered'
         WHEN res.spat_file IS NULL THEN 'spat_missing'
         WHEN mg.fails = 1 THEN 'interview_month'
         WHEN res.person_file IS NULL THEN 'module_missing'
         WHEN pg.fails = 1 THEN 'duplicate_pid'
         WHEN ri.fails = 1 THEN 'person_headcount'
         WHEN hg.fails = 1 THEN 'duplicate_hhid'
         WHEN rh.fails = 1 THEN 'household_headcount'
         WHEN coalesce(cm.status, 'missing') <> 'ok' THEN 'h3_missing' END AS first_check
  FROM cand c
  LEFT JOIN (SELECT stem, code, year, max(registered) AS registered FROM registered GROUP BY ALL) reg
    ON reg.stem = c.stem AND reg.code = c.code AND reg.year = c.year
  LEFT JOIN (SELECT stem, any_value(spat_file) AS spat_file, any_value(person_file) AS person_file
             FROM resolved GROUP BY stem) res ON res.stem = c.stem
  LEFT JOIN month_gate mg ON mg.source_file = res.spat_file
  LEFT JOIN pid_gate pg ON pg.source_file = res.person_file
  LEFT JOIN reconciled ri ON ri.source_file = res.person_file AND ri.level = 'ind'
  LEFT JOIN hhid_gate hg ON hg.source_file = res.person_file
  LEFT JOIN reconciled rh ON rh.source_file = res.person_file AND rh.level = 'hh'
  LEFT JOIN cell_matches cm ON cm.code = c.code AND cm.year = c.year
),
ranked AS (
  SELECT *, count(*) FILTER (WHERE first_check IS NULL) OVER (
      PARTITION BY code, year ORDER BY country NULLS FIRST, cat_year NULLS FIRST, file_name NULLS FIRST,
      survname NULLS FIRST, stem
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM checked
)
SELECT stem AS sid, code, year, survname,
  coalesce(first_check, CASE WHEN earlier > 0 THEN 'duplicate_survey' END) AS "check"
FROM ranked
WHERE coalesce(first_check, CASE WHEN earlier > 0 THEN 'duplicate_survey' END) IS NOT NULL"""
