"""CVSS expressions: entry choice, vector decoding, severity rank, v3.1 scores.

All expressions are native Spark column expressions, so they run inside
whole-stage code generation with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output column for each one-letter CVSS v3 metric code, in vector order.
METRIC_COLUMNS = (
    ("AV", "attack_vector"),
    ("AC", "attack_complexity"),
    ("PR", "privileges_required"),
    ("UI", "user_interaction"),
    ("S", "scope"),
    ("C", "confidentiality_impact"),
    ("I", "integrity_impact"),
    ("A", "availability_impact"),
)

# Dashboard severity names with their rank, most severe first.
SEVERITY_RANKS = (("CRITICAL", 4), ("HIGH", 3), ("MEDIUM", 2), ("LOW", 1))
SEVERITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "NONE")

# Public CVSS v3 qualitative rating scale: name, lowest and highest score.
SEVERITY_SCALE = (
    ("CRITICAL", 9.0, 10.0),
    ("HIGH", 7.0, 8.9),
    ("MEDIUM", 4.0, 6.9),
    ("LOW", 0.1, 3.9),
    ("NONE", 0.0, 0.0),
)

# Public CVSS v3.1 base metric weights.
ATTACK_VECTOR_WEIGHTS = {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2}
ATTACK_COMPLEXITY_WEIGHTS = {"L": 0.77, "H": 0.44}
PRIVILEGES_UNCHANGED_WEIGHTS = {"N": 0.85, "L": 0.62, "H": 0.27}
PRIVILEGES_CHANGED_WEIGHTS = {"N": 0.85, "L": 0.68, "H": 0.5}
USER_INTERACTION_WEIGHTS = {"N": 0.85, "R": 0.62}
IMPACT_WEIGHTS = {"H": 0.56, "L": 0.22, "N": 0.0}
SCOPE_VALUES = ("U", "C")


def chosen_entry(metrics: Column) -> Column:
    """The score entry the feed prefers: first v3.1 entry, else first v3.0."""
    v31 = metrics.getField("cvssMetricV31")
    v30 = metrics.getField("cvssMetricV30")
    return F.when(F.size(v31) > 0, F.try_element_at(v31, F.lit(1))).when(
        F.size(v30) > 0, F.try_element_at(v30, F.lit(1))
    )


def has_entry(metrics: Column) -> Column:
    """True when a v3.1 or v3.0 entry exists (the element yields a score row)."""
    v31 = metrics.getField("cvssMetricV31")
    v30 = metrics.getField("cvssMetricV30")
    return F.coalesce((F.size(v31) > 0) | (F.size(v30) > 0), F.lit(False))


def score_columns(entry: Column) -> list[Column]:
    """Flat score columns of a chosen entry."""
    data = entry.getField("cvssData")
    return [
        data.getField("version").alias("version"),
        data.getField("vectorString").alias("vector"),
        data.getField("baseScore").alias("base_score"),
        data.getField("baseSeverity").alias("base_severity"),
        entry.getField("exploitabilityScore").alias("exploitability_score"),
        entry.getField("impactScore").alias("impact_score"),
    ]


def metric_code(vector: Column, code: str, anchored: bool) -> Column:
    """Letter of one metric code in a vector, '' when absent, null on null.

    ``anchored=False`` searches ``CODE:`` anywhere in the text, the decoding
    the vulnerability summary publishes, so ``C:`` also matches inside
    ``AC:`` and ``I:`` inside ``UI:``. ``anchored=True`` only accepts the
    code name as a whole vector component.
    """
    prefix = "(?:^|/)" if anchored else ""
    return F.regexp_extract(vector, f"{prefix}{code}:([A-Z])", 1)


def metric_code_columns(vector: Column, anchored: bool) -> list[Column]:
    return [metric_code(vector, code, anchored).alias(name) for code, name in METRIC_COLUMNS]


def severity_rank(severity: Column) -> Column:
    """CRITICAL 4, HIGH 3, MEDIUM 2, LOW 1, anything else 0 (case-sensitive)."""
    rank = F.lit(0)
    for name, value in reversed(SEVERITY_RANKS):
        rank = F.when(severity == F.lit(name), F.lit(value)).otherwise(rank)
    return rank.cast("smallint")


def _weight(letter: Column, weights: dict[str, float]) -> Column:
    out = F.lit(None).cast("double")
    for key, value in weights.items():
        out = F.when(letter == F.lit(key), F.lit(value)).otherwise(out)
    return out


def roundup(value: Column) -> Column:
    """CVSS v3.1 Roundup: smallest one-decimal number not below the input."""
    scaled = F.round(value * F.lit(100000.0), 0).cast("long")
    return F.when(scaled % 10000 == 0, scaled.cast("double") / F.lit(100000.0)).otherwise(
        (F.floor(scaled.cast("double") / F.lit(10000.0)) + F.lit(1.0)) / F.lit(10.0)
    )


BASE_METRICS = ("AV", "AC", "PR", "UI", "S", "C", "I", "A")


def vector_components(vectors: DataFrame, vector: str) -> DataFrame:
    """One row per distinct vector with its eight base components as columns.

    The vector is split on '/', each part on its first ':'; a metric that
    occurs twice keeps its first occurrence. A pivot with the eight known
    metric names turns the parts into columns (null when absent).
    """
    distinct = vectors.select(F.col(vector).alias("_vector")).where(F.col("_vector").isNotNull()).distinct()
    parts = distinct.select("_vector", F.posexplode(F.split("_vector", "/")).alias("_pos", "_part"))
    named = parts.where(F.instr("_part", ":") > 0).select(
        "_vector",
        "_pos",
        F.substring_index("_part", ":", 1).alias("_metric"),
        F.expr("substring(_part, instr(_part, ':') + 1)").alias("_value"),
    ).where(F.col("_metric").isin(*BASE_METRICS))
    first = named.groupBy("_vector", "_metric").agg(F.min_by("_value", "_pos").alias("_value"))
    pivoted = first.groupBy("_vector").pivot("_metric", list(BASE_METRICS)).agg(F.first("_value"))
    for m in BASE_METRICS:
        if m not in pivoted.columns:
            pivoted = pivoted.withColumn(m, F.lit(None).cast("string"))
    return pivoted.select(F.col("_vector").alias(vector), *[F.col(m).alias(f"_cv_{m}") for m in BASE_METRICS])


def with_expected_score(df: DataFrame, vector: str, out: str) -> DataFrame:
    """Add ``out``: the base score the vector implies under the public CVSS
    v3.1 equations, null when any base component is missing or invalid.

    Scores are computed once per distinct vector (a small frame bounded by
    the CVSS vector space) and joined back on the vector.
    """
    comps = vector_components(df, vector)
    changed = F.col("_cv_S") == F.lit("C")
    weighted = comps.select(
        vector,
        _weight(F.col("_cv_AV"), ATTACK_VECTOR_WEIGHTS).alias("_w_av"),
        _weight(F.col("_cv_AC"), ATTACK_COMPLEXITY_WEIGHTS).alias("_w_ac"),
        F.when(changed, _weight(F.col("_cv_PR"), PRIVILEGES_CHANGED_WEIGHTS))
        .otherwise(_weight(F.col("_cv_PR"), PRIVILEGES_UNCHANGED_WEIGHTS))
        .alias("_w_pr"),
        _weight(F.col("_cv_UI"), USER_INTERACTION_WEIGHTS).alias("_w_ui"),
        _weight(F.col("_cv_C"), IMPACT_WEIGHTS).alias("_w_c"),
        _weight(F.col("_cv_I"), IMPACT_WEIGHTS).alias("_w_i"),
        _weight(F.col("_cv_A"), IMPACT_WEIGHTS).alias("_w_a"),
        F.coalesce(changed, F.lit(False)).alias("_changed"),
        F.coalesce(F.col("_cv_S").isin(*SCOPE_VALUES), F.lit(False)).alias("_scope_ok"),
    )
    one = F.lit(1.0)
    iss = one - (one - F.col("_w_c")) * (one - F.col("_w_i")) * (one - F.col("_w_a"))
    staged = weighted.select(
        "*",
        iss.alias("_iss"),
        (F.lit(8.22) * F.col("_w_av") * F.col("_w_ac") * F.col("_w_pr") * F.col("_w_ui")).alias("_exploitability"),
    )
    impact = F.when(
        F.col("_changed"),
        F.lit(7.52) * (F.col("_iss") - F.lit(0.029)) - F.lit(3.25) * F.pow(F.col("_iss") - F.lit(0.02), F.lit(15.0)),
    ).otherwise(F.lit(6.42) * F.col("_iss"))
    with_impact = staged.select("*", impact.alias("_impact"))
    total = F.col("_impact") + F.col("_exploitability")
    score = F.when(F.col("_impact") <= 0, F.lit(0.0)).otherwise(
        roundup(F.least(F.when(F.col("_changed"), F.lit(1.08) * total).otherwise(total), F.lit(10.0)))
    )
    valid = F.col("_scope_ok")
    for w in ("_w_av", "_w_ac", "_w_pr", "_w_ui", "_w_c", "_w_i", "_w_a"):
        valid = valid & F.col(w).isNotNull()
    scores = with_impact.select(vector, F.when(valid, score).alias(out))
    return df.join(scores, [vector], "left")


def severity_for_score(score: Column) -> Column:
    """Qualitative rating of a score on the public CVSS v3 scale."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score == 0.0, F.lit("NONE"))
        .when(score < 4.0, F.lit("LOW"))
        .when(score < 7.0, F.lit("MEDIUM"))
        .when(score < 9.0, F.lit("HIGH"))
        .otherwise(F.lit("CRITICAL"))
    )
