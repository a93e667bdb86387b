"""How people fare with their devices and applications: scorecard, drivers, terms, backtest, anomalies.

Feeds are reduced to one row per (user, day) or per (label, day) before they are joined or compared, so
hot users and repeated rows cost no more than others. Windows run over daily means only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlens.functions import rules
from dexlens.operators.cleaning import CLEAN_FEEDS_CTE
from dexlens.operators.cross_feed import KEYS, NEGATIVE_SCORE

ACTIVE_DAYS = 6
FOLLOW_UP_DAYS = 30
BASELINE_DAYS, MIN_BASELINE_POINTS, MAX_DEVIATIONS = 28, 14, 3
MEASURES = {
    "device_model": ("model", ("cpu_usage", "ram_usage", "disk_usage")),
    "application": ("name", ("crash_rate", "cpu_consumption", "ram_consumption")),
}


def _number(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c).cast("double"))


def _scored_answers(answers: DataFrame) -> DataFrame:
    """Answers with a score and a day, identical rows once."""
    return answers.where("score_sentiment is not null and record_date is not null").dropDuplicates()


def _day_points(rows: DataFrame, scored_rules: list[Column], name: str) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.max(rules.points(scored_rules)).alias(name))


def user_day_scores(devices: DataFrame, apps: DataFrame) -> DataFrame:
    """The highest risk score of any same-day pair of a device row and an application row of a user."""
    d = _day_points(devices, rules.user_device_rules(), "device_points")
    a = _day_points(apps, rules.user_app_rules(), "app_points")
    return d.join(a, KEYS).select(*KEYS, (F.col("device_points") + F.col("app_points")).cast("int").alias("score_risk"))


def experience_scorecard(users: DataFrame, devices: DataFrame, apps: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per department and month: activity, device load, stability, satisfaction, users at risk.

    Departments are compared without case and outer spaces. A row of another feed counts for every
    department that its user has on that day, once for each.
    """
    month = F.trunc("record_date", "month").alias("month")
    named = users.where("record_date is not null").withColumn("department", F.lower(F.trim("department")))
    active = F.when(F.col("number_of_days_since_last_seen") < ACTIVE_DAYS, F.col("id"))
    parts = [named.groupBy("department", month).agg(F.count_distinct(active).alias("active_users"))]
    member = named.select(F.col("id").alias("user_id"), "record_date", "department").distinct()

    def add(rows: DataFrame, **values: Column) -> None:
        daily = rows.groupBy(*KEYS).agg(*[F.sum(v).alias(k) for k, v in values.items()])
        parts.append(member.join(daily, KEYS).groupBy("department", month).agg(*[F.sum(k).alias(k) for k in values]))

    def known(c: str) -> Column:
        return F.when(_number(c).isNotNull(), F.lit(1))

    add(devices, cpu=_number("cpu_usage"), cpu_n=known("cpu_usage"), ram=_number("ram_usage"), ram_n=known("ram_usage"))
    add(apps, crash=_number("crash_rate"), crash_n=known("crash_rate"))
    score = F.col("score_sentiment")
    add(answers, score=score, score_n=F.when(score.isNotNull(), 1), negative=F.when(score <= NEGATIVE_SCORE, 1))
    risky = user_day_scores(devices, apps).where(F.col("score_risk") >= rules.MIN_RISK_SCORE)
    parts.append(member.join(risky, KEYS).groupBy("department", month).agg(F.count_distinct("user_id").alias("at_risk_users")))

    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    totals = every.groupBy("department", "month").agg(*[F.sum(c).alias(c) for c in every.columns[2:]])
    return totals.select(
        "department", "month", "active_users", F.try_divide("cpu", "cpu_n").alias("avg_cpu_usage"),
        F.try_divide("ram", "ram_n").alias("avg_ram_usage"), F.try_divide("crash", "crash_n").alias("avg_crash_rate"),
        F.try_divide("score", "score_n").alias("avg_score"),
        F.try_divide(F.coalesce("negative", F.lit(0)), F.col("score_n")).alias("negative_share"),
        F.coalesce("at_risk_users", F.lit(0)).alias("at_risk_users"))


def negative_comment_terms(answers: DataFrame) -> DataFrame:
    """Words of comments on negative answers, and how much more often they come with those than others do."""
    words = F.regexp_extract_all("comment", F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1)
    terms = F.array_distinct(F.transform(words, F.lower))
    rows = (answers.where("score_sentiment is not null and comment is not null").dropDuplicates()
            .select((F.col("score_sentiment") <= NEGATIVE_SCORE).alias("negative"), terms.alias("terms")).where("size(terms) > 0"))
    share = rows.agg(F.avg(F.col("negative").cast("double"))).scalar()
    counts = rows.select("negative", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if("negative").alias("negative_comments"), F.count_if(~F.col("negative")).alias("other_comments"))
    own = F.col("negative_comments") / (F.col("negative_comments") + F.col("other_comments"))
    return counts.where("negative_comments > 0").select(
        "term", "negative_comments", "other_comments", (own / share).alias("lift"))


def _drivers(daily: DataFrame, rows: DataFrame, kind: str, label: str) -> DataFrame:
    met = rows.where(F.col(label).isNotNull()).select(*KEYS, F.col(label).alias("label")).distinct().join(daily, KEYS)
    by_label = met.groupBy("label").agg(F.sum("n").alias("answers"), F.sum("negative").alias("negative_answers"))
    total = met.groupBy(*KEYS).agg(F.first("n").alias("n"), F.first("negative").alias("negative")).agg(
        F.struct(F.sum("n").alias("all_answers"), F.sum("negative").alias("all_negative")))
    both = by_label.withColumn("total", total.scalar()).select("*", "total.*").withColumns({
        "kind": F.lit(kind), "other_answers": F.expr("all_answers - answers"),
        "other_negative_answers": F.expr("all_negative - negative_answers"), "p": F.expr("all_negative / all_answers"),
        "negative_share": F.expr("negative_answers / answers")})
    both = both.withColumn("other_negative_share", F.try_divide("other_negative_answers", "other_answers"))
    spread = F.sqrt(F.expr("p * (1 - p)") * (1 / F.col("answers") + F.try_divide(F.lit(1), F.col("other_answers"))))
    z = F.when(F.col("p").between(1e-12, 1 - 1e-12), (F.col("negative_share") - F.col("other_negative_share")) / spread)
    return both.select("kind", "label", "answers", "negative_answers", "other_answers", "other_negative_answers",
                       "negative_share", "other_negative_share", z.alias("z_score"))


def negative_feedback_drivers(answers: DataFrame, devices: DataFrame, apps: DataFrame) -> DataFrame:
    """Device models and applications of an answer's day, with the negative share of answers that met them.

    The z-score compares that share with the one of answers that met only other labels of the kind.
    """
    daily = _scored_answers(answers).groupBy(*KEYS).agg(
        F.count("*").alias("n"), F.count_if(F.col("score_sentiment") <= NEGATIVE_SCORE).alias("negative"))
    return _drivers(daily, devices, "device_model", "model").union(_drivers(daily, apps, "application", "name"))


def risk_score_backtest(users: DataFrame, devices: DataFrame, apps: DataFrame, answers: DataFrame) -> DataFrame:
    """How often the user-days of each risk score were followed by a negative answer within 30 days."""
    days = users.select(F.col("id").alias("user_id"), "record_date").distinct().join(user_day_scores(devices, apps), KEYS)
    daily = _scored_answers(answers).groupBy(*KEYS).agg(F.max(F.col("score_sentiment") <= NEGATIVE_SCORE).alias("negative"))
    # Each answer is laid on the days before it, which bounds the work to 30 rows for each.
    before = F.sequence(F.date_sub("record_date", FOLLOW_UP_DAYS), F.date_sub("record_date", 1))
    follow = daily.select("user_id", "negative", F.explode(before).alias("record_date")).groupBy(*KEYS).agg(
        F.max("negative").alias("negative"))
    counts = days.join(follow, KEYS, "left").groupBy("score_risk").agg(
        F.count("*").alias("user_days"), F.count("negative").alias("answered_days"), F.count_if("negative").alias("negative_days"))
    scores = users.sparkSession.range(5).select(F.col("id").cast("int").alias("score_risk"))
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("user_days", "answered_days", "negative_days")}
    return scores.join(counts, "score_risk", "left").withColumns(zero).withColumn(
        "negative_share", F.try_divide("negative_days", "answered_days"))


def usage_anomalies(devices: DataFrame, apps: DataFrame) -> DataFrame:
    """Days on which a model's or application's daily mean leaves the range of the four weeks before."""
    points = None
    for (kind, (label, measures)), rows in zip(MEASURES.items(), (devices, apps), strict=True):
        means = [F.avg(F.when(F.abs(_number(m)) < float("inf"), _number(m))).alias(m) for m in measures]
        daily = rows.where(F.col("record_date").isNotNull() & F.col(label).isNotNull()).groupBy(
            F.lit(kind).alias("kind"), F.col(label).alias("label"), F.col("record_date").alias("date")).agg(*means)
        long = daily.unpivot(["kind", "label", "date"], list(measures), "measure", "value").where("value is not null")
        points = long if points is None else points.union(long)
    before = (Window.partitionBy("kind", "label", "measure").orderBy(F.unix_date("date"))
              .rangeBetween(-BASELINE_DAYS, -1))
    judged = points.withColumns({"baseline_mean": F.avg("value").over(before), "baseline_stddev": F.stddev_samp("value").over(before),
                                 "baseline_days": F.count("value").over(before)})
    far = F.abs(F.col("value") - F.col("baseline_mean")) > MAX_DEVIATIONS * F.col("baseline_stddev")
    return judged.where((F.col("baseline_days") >= MIN_BASELINE_POINTS) & (F.col("baseline_stddev") > 1e-9) & far).select(
        "kind", "label", "measure", "date", "value", "baseline_mean", "baseline_stddev", "baseline_days")


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, row by row.

_POINTS_SQL = ("(CASE WHEN d.cpu_usage > 85 THEN 1 ELSE 0 END + CASE WHEN d.ram_usage > 85 THEN 1 ELSE 0 END"
               " + CASE WHEN a.crash_rate > 0.3 THEN 1 ELSE 0 END + CASE WHEN d.is_encrypted = FALSE THEN 1 ELSE 0 END)")

_SCORED_SQL = CLEAN_FEEDS_CTE + """,
scored AS (SELECT DISTINCT * FROM answers WHERE score_sentiment IS NOT NULL AND record_date IS NOT NULL)
"""

EXPERIENCE_SCORECARD_SQL = CLEAN_FEEDS_CTE + f""",
named AS (SELECT *, lower(trim(department, ' ')) AS dept, date_trunc('month', record_date)::DATE AS month
          FROM users WHERE record_date IS NOT NULL),
member AS (SELECT DISTINCT dept, month, id, record_date FROM named),
base AS (SELECT dept, month, count(DISTINCT id) FILTER (WHERE number_of_days_since_last_seen < 6) AS active_users
         FROM named GROUP BY dept, month),
load AS (SELECT dept, month, avg(cpu_usage) FILTER (WHERE NOT isnan(cpu_usage)) AS cpu,
                avg(ram_usage) FILTER (WHERE NOT isnan(ram_usage)) AS ram
         FROM member m JOIN devices d ON d.user_id = m.id AND d.record_date = m.record_date GROUP BY dept, month),
stable AS (SELECT dept, month, avg(crash_rate) FILTER (WHERE NOT isnan(crash_rate)) AS crash
           FROM member m JOIN apps a ON a.user_id = m.id AND a.record_date = m.record_date GROUP BY dept, month),
content AS (SELECT dept, month, avg(score_sentiment) AS score,
                   count(*) FILTER (WHERE score_sentiment <= 2) / nullif(count(score_sentiment), 0) AS negative
            FROM member m JOIN answers s ON s.user_id = m.id AND s.record_date = m.record_date GROUP BY dept, month),
risky AS (SELECT dept, month, count(DISTINCT m.id) AS n FROM member m
          JOIN devices d ON d.user_id = m.id AND d.record_date = m.record_date
          JOIN apps a ON a.user_id = m.id AND a.record_date = m.record_date
          WHERE {_POINTS_SQL} >= 2 GROUP BY dept, month)
SELECT b.dept AS department, b.month, active_users, cpu, ram, crash, score, negative, coalesce(n, 0) AS at_risk_users
FROM base b
LEFT JOIN load l ON l.dept IS NOT DISTINCT FROM b.dept AND l.month = b.month
LEFT JOIN stable t ON t.dept IS NOT DISTINCT FROM b.dept AND t.month = b.month
LEFT JOIN content c ON c.dept IS NOT DISTINCT FROM b.dept AND c.month = b.month
LEFT JOIN risky r ON r.dept IS NOT DISTINCT FROM b.dept AND r.month = b.month
"""

NEGATIVE_COMMENT_TERMS_SQL = CLEAN_FEEDS_CTE + r""",
rows AS (SELECT score_sentiment <= 2 AS negative, list_distinct(list_transform(
             regexp_extract_all(comment, '[\p{L}\p{M}\p{N}]+'), lambda x: lower(x))) AS terms
         FROM (SELECT DISTINCT * FROM answers WHERE score_sentiment IS NOT NULL AND comment IS NOT NULL)),
said AS (SELECT * FROM rows WHERE len(terms) > 0)
SELECT term, count(*) FILTER (WHERE negative) AS negative_comments, count(*) FILTER (WHERE NOT negative) AS other_comments,
       avg(negative::INT) / (SELECT avg(negative::INT) FROM said) AS lift
FROM (SELECT negative, unnest(terms) AS term FROM said) GROUP BY term HAVING bool_or(negative)
"""

NEGATIVE_FEEDBACK_DRIVERS_SQL = _SCORED_SQL + """,
numbered AS (SELECT *, row_number() OVER () AS answer, score_sentiment <= 2 AS negative FROM scored),
met AS (
  SELECT DISTINCT 'device_model' AS kind, model AS label, answer, negative FROM numbered s
  JOIN devices d ON d.user_id = s.user_id AND d.record_date = s.record_date WHERE model IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'application', name, answer, negative FROM numbered s
  JOIN apps a ON a.user_id = s.user_id AND a.record_date = s.record_date WHERE name IS NOT NULL),
total AS (SELECT kind, count(DISTINCT answer) AS n, count(DISTINCT answer) FILTER (WHERE negative) AS bad FROM met GROUP BY kind),
own AS (SELECT kind, label, count(*) AS a, count(*) FILTER (WHERE negative) AS b FROM met GROUP BY kind, label)
SELECT kind, label, a AS answers, b AS negative_answers, n - a AS other_answers, bad - b AS other_negative_answers, b / a AS share,
       CASE WHEN n > a THEN (bad - b) / (n - a) END AS other_share,
       CASE WHEN n > a AND bad > 0 AND bad < n THEN
            (b / a - (bad - b) / (n - a)) / sqrt(bad / n * (1 - bad / n) * (1 / a + 1 / (n - a))) END AS z_score
FROM own JOIN total USING (kind)
"""

RISK_SCORE_BACKTEST_SQL = _SCORED_SQL + f""",
days AS (SELECT u.id AS user_id, u.record_date AS day, max({_POINTS_SQL}) AS score FROM (SELECT DISTINCT id, record_date FROM users) u
         JOIN devices d ON d.user_id = u.id AND d.record_date = u.record_date
         JOIN apps a ON a.user_id = u.id AND a.record_date = u.record_date GROUP BY u.id, u.record_date),
followed AS (SELECT score, day, count(s.score_sentiment) > 0 AS answered, coalesce(bool_or(s.score_sentiment <= 2), FALSE) AS negative
             FROM days LEFT JOIN scored s ON s.user_id = days.user_id AND s.record_date - day BETWEEN 1 AND 30
             GROUP BY days.user_id, day, score)
SELECT CAST(range AS INTEGER) AS score_risk, count(score) AS user_days, count(*) FILTER (WHERE answered) AS answered_days,
       count(*) FILTER (WHERE negative) AS negative_days,
       count(*) FILTER (WHERE negative) / nullif(count(*) FILTER (WHERE answered), 0) AS negative_share
FROM range(5) LEFT JOIN followed ON score = range GROUP BY range
"""


def _series_sql(kind: str, table: str, label: str, measure: str) -> str:
    return (f"SELECT '{kind}' AS kind, {label} AS label, '{measure}' AS measure, record_date AS date, avg({measure}) AS value "
            f"FROM {table} WHERE {label} IS NOT NULL AND record_date IS NOT NULL AND isfinite({measure}) GROUP BY {label}, record_date")


USAGE_ANOMALIES_SQL = CLEAN_FEEDS_CTE + ",\npoints AS (" + "\nUNION ALL ".join(
    _series_sql(kind, table, label, measure) for (kind, (label, measures)), table in zip(MEASURES.items(), ("devices", "apps"))
    for measure in measures) + """)
SELECT p.kind, p.label, p.measure, p.date, p.value, avg(b.value) AS mean, stddev_samp(b.value) AS deviation, count(*) AS days
FROM points p JOIN points b ON b.kind = p.kind AND b.label = p.label AND b.measure = p.measure AND p.date - b.date BETWEEN 1 AND 28
GROUP BY p.kind, p.label, p.measure, p.date, p.value
HAVING count(*) >= 14 AND stddev_samp(b.value) > 1e-9 AND abs(p.value - avg(b.value)) > 3 * stddev_samp(b.value)
"""
