"""Learned triage: exploitation likelihood and severity from description text.

Both models are Spark ML pipelines trained on the executors (distributed
L-BFGS over cached feature vectors); features are built with native column
expressions. A fixed 20% of advisories, chosen by a hash of the advisory id,
is held out and never trained on, so the split is reproducible and
independent of partitioning.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.functions import cvss, text
from vulnlake.plans import enrichment
from vulnlake.plans.sketches import bernoulli_keep

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 20
SEVERITY_CLASSES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
# Vector code letters considered as indicator features, per metric.
CODE_LETTERS = {
    "AV": "NALP",
    "AC": "LH",
    "PR": "NLH",
    "UI": "NR",
    "S": "UC",
    "C": "HLN",
    "I": "HLN",
    "A": "HLN",
}
STATUSES = ("Analyzed", "Modified", "Awaiting Analysis", "Undergoing Analysis", "Received", "Deferred", "Rejected")
TAGS = ("exploit", "patch", "vendor advisory", "third party advisory", "mitigation", "issue tracking")


def _write_report(spark, model_path: str, report: dict) -> None:
    """Store the evaluation next to the saved model (one small JSON file)."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string").coalesce(1).write.mode(
        "overwrite"
    ).text(os.path.join(model_path, "evaluation"))


def in_holdout(cve_id: Column) -> Column:
    return bernoulli_keep(cve_id, HOLDOUT_FRACTION, HOLDOUT_SEED)


def _tag_flag(tag: str) -> Column:
    refs = F.col("cve").getField("references")
    return F.coalesce(
        F.exists(
            refs,
            lambda r: F.coalesce(F.exists(r.getField("tags"), lambda t: F.lower(text.trimmed(t)) == F.lit(tag)), F.lit(False)),
        ),
        F.lit(False),
    ).cast("double")


def _feature_fields() -> dict[str, Column]:
    """Per-advisory inputs taken from the kept element."""
    cve = F.col("cve")
    metrics = cve.getField("metrics")
    entry = cvss.chosen_entry(metrics)
    has = cvss.has_entry(metrics)
    configurations = cve.getField("configurations")
    nodes = text.flattened(configurations, "nodes")
    matches = text.flattened(nodes, "cpeMatch")
    fields = {
        "_vector": F.when(has, entry.getField("cvssData").getField("vectorString")),
        "_exploitability": F.when(has, entry.getField("exploitabilityScore")),
        "_impact": F.when(has, entry.getField("impactScore")),
        "_status": cve.getField("vulnStatus"),
        "_references": text.size_or_zero(cve.getField("references")).cast("double"),
        "_cpes": text.size_or_zero(matches).cast("double"),
    }
    for tag in TAGS:
        fields["_tag_" + tag.replace(" ", "_")] = _tag_flag(tag)
    return fields


def exploit_features(records: DataFrame) -> DataFrame:
    """One feature row per bronze advisory (nothing from exploit tables)."""
    rows = enrichment.advisories(records, **_feature_fields())
    cols: dict[str, Column] = {
        "f_scored": F.col("base_score").isNotNull().cast("double"),
        "f_base": F.coalesce(F.col("base_score"), F.lit(0.0)),
        "f_exploitability": F.coalesce(F.col("_exploitability"), F.lit(0.0)),
        "f_impact": F.coalesce(F.col("_impact"), F.lit(0.0)),
        "f_references": F.log1p(F.col("_references")),
        "f_cpes": F.log1p(F.col("_cpes")),
        "f_desc_len": F.log1p(F.coalesce(F.length("description"), F.lit(0)).cast("double")),
        "f_year": F.coalesce(F.year("published"), F.lit(2000)).cast("double") - F.lit(2000.0),
    }
    for code, letters in CODE_LETTERS.items():
        value = cvss.metric_code(F.col("_vector"), code, anchored=True)
        for letter in letters:
            cols[f"f_{code}_{letter}"] = F.coalesce(value == F.lit(letter), F.lit(False)).cast("double")
    for status in STATUSES:
        cols["f_status_" + status.replace(" ", "_")] = F.coalesce(F.col("_status") == F.lit(status), F.lit(False)).cast(
            "double"
        )
    for tag in TAGS:
        cols["f_tag_" + tag.replace(" ", "_")] = F.col("_tag_" + tag.replace(" ", "_"))
    return rows.select("cve_id", *[expr.alias(name) for name, expr in cols.items()])


def exploited_classifier(records: DataFrame, catalog: DataFrame, model_dir: str | None = None) -> tuple[DataFrame, float | None]:
    """Train on 80% of advisories, score all; return (scores, held-out AUC).

    The area is undefined, None, where the held-out advisories carry one label only.
    """
    features = exploit_features(records)
    labelled = enrichment._flag_in(features, enrichment.catalog_ids(catalog), "_in_catalog").select(
        "*", F.col("_in_catalog").cast("double").alias("label"), in_holdout(F.col("cve_id")).alias("in_holdout")
    ).persist()
    names = [c for c in features.columns if c.startswith("f_")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.05, elasticNetParam=0.0, standardization=True),
        ]
    )
    model = pipeline.fit(labelled.where(~F.col("in_holdout")))
    if model_dir:
        model.write().overwrite().save(os.path.join(model_dir, "exploited_classifier"))
    scored = model.transform(labelled).select(
        "cve_id",
        vector_to_array("probability")[1].alias("exploit_probability"),
        "in_holdout",
        "label",
        "rawPrediction",
    )
    held_out = scored.where("in_holdout")
    both_labels = held_out.select("label").distinct().count() == 2
    auc = float(BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held_out)) if both_labels else None
    if model_dir:
        _write_report(labelled.sparkSession, os.path.join(model_dir, "exploited_classifier"), {"holdout_auc": "undefined" if auc is None else auc, "features": names})
    labelled.unpersist()
    return scored.select("cve_id", "exploit_probability", "in_holdout"), auc


def severity_text_examples(records: DataFrame) -> DataFrame:
    """Advisories with description, upper-cased severity and class index."""
    rows = enrichment.advisories(records).where(F.col("description").isNotNull())
    severity = F.upper(F.col("base_severity"))
    label = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(SEVERITY_CLASSES))):
        label = F.when(severity == F.lit(name), F.lit(float(i))).otherwise(label)
    return rows.select("cve_id", "description", label.alias("label"), in_holdout(F.col("cve_id")).alias("in_holdout"))


# Hash buckets that all words of the descriptions share.
TEXT_BUCKETS = 1 << 16


def severity_from_description(records: DataFrame, model_dir: str | None = None) -> tuple[DataFrame, dict[str, float]]:
    """Predict severity from description text; return (predictions, metrics).

    Trains a multinomial logistic regression on TF-IDF of word tokens over
    scored advisories outside the hold-out. Predictions cover unscored
    advisories with a description and every held-out advisory.
    """
    examples = severity_text_examples(records).persist()
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="description", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+"),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=TEXT_BUCKETS),
            IDF(inputCol="_tf", outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=50, regParam=0.01),
        ]
    )
    train = examples.where(F.col("label").isNotNull() & ~F.col("in_holdout"))
    model: PipelineModel = pipeline.fit(train)
    if model_dir:
        model.write().overwrite().save(os.path.join(model_dir, "severity_from_description"))
    targets = examples.where(F.col("label").isNull() | (F.col("in_holdout") & F.col("label").isNotNull()))
    predicted = model.transform(targets)
    names = F.array(*[F.lit(n) for n in SEVERITY_CLASSES])
    out = predicted.select(
        "cve_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_severity"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        (F.col("in_holdout") & F.col("label").isNotNull()).alias("in_holdout"),
        "label",
        "prediction",
    )
    held = out.where("in_holdout")
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(held)
    majority = held.groupBy("label").count().agg(F.max("count").alias("m"), F.sum("count").alias("n")).first()
    share = float(majority["m"]) / float(majority["n"]) if majority and majority["n"] else 0.0
    metrics = {"holdout_accuracy": float(accuracy), "majority_share": share}
    if model_dir:
        _write_report(examples.sparkSession, os.path.join(model_dir, "severity_from_description"), metrics)
    examples.unpersist()
    return out.select("cve_id", "predicted_severity", "confidence", "in_holdout"), metrics
