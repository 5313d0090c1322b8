"""Models that predict values missing from legacy data: circulation modifiers, prices and record merges.

Each job splits the labelled rows into training and test sets, then publishes the fitted ``model`` and a ``report`` of
test metrics. To score a later export, pass the model to the matching ``predict_`` function. The modifier and price
models are tables with one ``weight`` per observed ``token``, so vocabulary size is unbounded; the merge model is a
``PipelineModel``. Predictions are rounded so that they do not depend on floating-point summation order.
"""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reshelve.functions import marc
from reshelve.functions.text import (
    fold_case,
    letters_and_digits,
    location_key,
    null_to_empty,
)
from reshelve.functions.values import parse_date, parse_money
from reshelve.operators.joins import lookup_join
from reshelve.operators.shaping import union_all
from reshelve.operators.tuning import (
    array_literal,
    compute_once,
    repartition_small_input,
)
from reshelve.plans.locations import apply_location_map
from reshelve.sources.delivery import Delivery, Folders
from reshelve.sources.marcxml import snapshot_catalog
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Workspace

# Token shared by every holding. Its weight is the model's prior or intercept.
BIAS_TOKEN = "base"
# Additive smoothing for naive Bayes: the pseudocount added to each (token, label) pair.
SMOOTHING = 0.1
# Backfitting passes over the price features. Each token is regularized with one extra zero-residual observation.
BACKFIT_ITERATIONS = 2
# Every n-th labelled row is held out for evaluation.
HOLDINGS_TEST_STEP = 5
PAIRS_TEST_STEP = 3
SCORE_DIGITS = 4


def _assign_split(key: str, step: int) -> Column:
    return F.when(F.col(key) % step == 0, "test").otherwise("train")


def _in_split(name: str) -> Column:
    return F.col("split") == name


def _tokens(**features: Column) -> dict[str, Column]:
    """Return the bias token followed by one token per feature, such as ``year=1999``."""
    return {
        BIAS_TOKEN: F.lit(BIAS_TOKEN),
        **{
            name: F.concat_ws("=", F.lit(name), value)
            for name, value in features.items()
        },
    }


def _call_number_features() -> dict[str, Column]:
    """Extract call number features: the leading collection code and the pattern of the full label."""
    label = F.regexp_replace(
        fold_case(F.trim(null_to_empty("l_call_num"))), r"\d+", "9"
    )
    return {
        "collection": F.substring_index(label, " ", 1),
        "shape": F.regexp_replace(label, r"(?<= )\p{L}+", "A"),
    }


def _aggregate_examples(
    train: DataFrame, tokens: Mapping[str, Column], keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Group training rows by all tokens and keys, with each group's row count in ``n``."""
    grouped = train.groupBy(
        *keys, *(token.alias(feature) for feature, token in tokens.items())
    )
    examples = materialize(grouped.agg(F.count("*").alias("n"), *agg_exprs))
    if examples.isEmpty():
        raise ValueError("There are no labelled holdings to learn from")
    return examples


def _with_weights(
    holdings: DataFrame, tokens: Mapping[str, Column], model: DataFrame
) -> DataFrame:
    """Add ``weights``: the bias weight, followed by the weights of the holding's in-vocabulary tokens."""
    features = [feature for feature in tokens if feature != BIAS_TOKEN]
    tokenized = weighted = holdings.withColumns(
        {f"_{feature}": tokens[feature] for feature in features}
    )
    for feature in features:
        feature_weights = model.filter(F.col("token").startswith(feature)).toDF(
            f"_{feature}", f"_{feature}_weight"
        )
        weighted = lookup_join(
            weighted,
            feature_weights,
            f"_{feature}",
            spread_by="hseq",
            typical_rows=tokenized,
        )
    [bias_json] = (
        model.filter(F.col("token") == BIAS_TOKEN)
        .select(F.to_json(F.array("weight")))
        .first()
    )
    known_weights = F.array_compact(
        F.array(*(f"_{feature}_weight" for feature in features))
    )
    weights = F.concat(
        F.from_json(F.lit(bias_json), ArrayType(model.schema["weight"].dataType)),
        known_weights,
    )
    return weighted.select(*holdings.columns, weights.alias("weights"))


def _modifier_tokens() -> dict[str, Column]:
    return _tokens(
        **_call_number_features(),
        price=F.round(2 * F.log2(parse_money("l_price"))).cast("int"),
    )


def _fit_naive_bayes(examples: DataFrame, label_counts: Mapping[str, int]) -> DataFrame:
    """Return each token's smoothed log-likelihood per label, as an array of (``log_chance``, ``label``)."""
    tokens = examples.select(
        "label", "n", F.explode(F.array(*_modifier_tokens())).alias("token")
    )
    by_label = tokens.groupBy("token", "label").agg(F.sum("n").alias("n"))
    counts = by_label.groupBy("token").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts")
    )

    def label_weight(total: Column) -> Column:
        count = F.coalesce(F.col("counts")[total["label"]], F.lit(0))
        likelihood = F.when(F.col("token") == BIAS_TOKEN, count).otherwise(
            (count + SMOOTHING) / (total["n"] + 1)
        )
        return F.struct(
            F.log(likelihood).alias("log_chance"), total["label"].alias("label")
        )

    label_rows = [{"label": label, "n": n} for label, n in label_counts.items()]
    label_totals = array_literal(label_rows, "struct<label:string,n:long>")
    return counts.select(
        "token", F.transform(label_totals, label_weight).alias("weight")
    )


def predict_modifiers(holdings: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` modifier and its ``confidence``, based on ``l_call_num`` and ``l_price``."""

    def score_label(entry: Column, index: Column) -> Column:
        total = F.aggregate(
            "weights", F.lit(0.0), lambda acc, weight: acc + weight[index]["log_chance"]
        )
        return entry.withField("log_chance", total)

    weighted = _with_weights(holdings, _modifier_tokens(), model)
    scored = compute_once(
        weighted, "scores", F.transform(F.col("weights")[0], score_label)
    )
    scored = scored.withColumn("best", F.array_max("scores"))
    best = F.col("best")
    normalizer = F.aggregate(
        "scores.log_chance",
        F.lit(0.0),
        lambda acc, x: acc + F.exp(x - best["log_chance"]),
    )
    confidence = F.round(1 / normalizer, SCORE_DIGITS)
    return scored.select(
        *holdings.columns,
        best["label"].alias("predicted"),
        confidence.alias("confidence"),
    )


def circ_modifier_predict(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Train a naive Bayes classifier on mapped holdings and predict a circulation modifier for every holding."""
    data = Delivery(spark, data_dir)
    holdings = apply_location_map(
        repartition_small_input(data.table("holdings")), data.table("lookups")
    )
    holdings = holdings.withColumn("label", fold_case("circ_modifier")).withColumn(
        "split",
        F.when(F.col("label").isNull(), "unlabelled").otherwise(
            _assign_split("hseq", HOLDINGS_TEST_STEP)
        ),
    )
    examples = _aggregate_examples(
        holdings.filter(_in_split("train")), _modifier_tokens(), ["label"]
    )
    # Safe to collect: the number of labels is bounded by the number of rows in the location map.
    label_counts = dict(sorted(examples.groupBy("label").sum("n").collect()))
    with Workspace(spark, out_dir).publish("circ_modifier_predict") as out:
        out.write("model", _fit_naive_bayes(examples, label_counts))
        predicted = predict_modifiers(holdings, out.read("model"))
        out.write(
            "predictions",
            predicted.select("hseq", "split", "label", "predicted", "confidence"),
        )
        majority_label = max(label_counts, key=label_counts.get)
        report = (
            out.read("predictions")
            .filter(_in_split("test"))
            .agg(
                F.count("*").alias("n_test"),
                F.avg((F.col("predicted") == F.col("label")).cast("int")).alias(
                    "accuracy"
                ),
                F.avg((F.col("label") == majority_label).cast("int")).alias(
                    "baseline_accuracy"
                ),
            )
        )
        out.write("report", report)
    return out.read("predictions")


def _price_tokens() -> dict[str, Column]:
    year = F.year(parse_date("l_create_date"))
    return _tokens(
        location=location_key("l_location"), year=year, **_call_number_features()
    )


def _fit_additive(examples: DataFrame) -> DataFrame:
    """Backfit token weights one feature at a time, so that each row's weights sum to approximately its ``error``."""
    updates = []
    for feature in [
        BIAS_TOKEN,
        *BACKFIT_ITERATIONS * [name for name in _price_tokens() if name != BIAS_TOKEN],
    ]:
        regularized_mean = F.sum(F.col("n") * F.col("error")) / (
            F.sum("n") + int(feature != BIAS_TOKEN)
        )
        updates.append(
            materialize(examples.groupBy(feature).agg(regularized_mean.alias("weight")))
        )
        fitted = lookup_join(examples, updates[-1], feature, stored=True)
        examples = fitted.withColumn("error", F.col("error") - F.col("weight")).drop(
            "weight"
        )
    all_updates = union_all(update.toDF("token", "weight") for update in updates)
    return all_updates.groupBy("token").agg(F.sum("weight").alias("weight"))


def predict_prices(holdings: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` price, based on ``l_location``, ``l_call_num`` and ``l_create_date``."""
    log_price = F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight)
    price = F.greatest(F.round(F.exp(log_price), 2), F.lit(0.01))
    return _with_weights(holdings, _price_tokens(), model).select(
        *holdings.columns, price.alias("predicted")
    )


def price_impute(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Train an additive price model by backfitting and estimate a replacement price for every holding.

    Location, collection and age have multiplicative effects on price, so the model is fitted to log prices.
    """
    price = parse_money("l_price")
    holdings = repartition_small_input(
        Delivery(spark, data_dir).table("holdings")
    ).withColumn("price", F.when(price > 0, price))
    holdings = holdings.withColumn(
        "split",
        F.when(F.col("price").isNull(), "missing").otherwise(
            _assign_split("hseq", HOLDINGS_TEST_STEP)
        ),
    )
    # Group rows with identical features: weighted least squares on the group means has the same solution.
    means = _aggregate_examples(
        holdings.filter(_in_split("train")),
        _price_tokens(),
        [],
        F.avg(F.log("price")).alias("error"),
    )
    with Workspace(spark, out_dir).publish("price_impute") as out:
        out.write("model", _fit_additive(means))
        predicted = predict_prices(holdings, out.read("model"))
        out.write(
            "predictions", predicted.select("hseq", "split", "price", "predicted")
        )
        predictions = out.read("predictions")
        actual = F.col("price").cast("double")
        median_price = (
            predictions.filter(_in_split("train"))
            .agg(F.percentile_approx(actual, 0.5))
            .first()[0]
        )
        report = predictions.filter(_in_split("test")).agg(
            F.count("*").alias("n_test"),
            F.percentile_approx(F.abs(actual - F.col("predicted")), 0.5).alias(
                "median_error"
            ),
            F.percentile_approx(F.abs(actual - median_price), 0.5).alias(
                "baseline_median_error"
            ),
        )
        out.write("report", report)
    return predictions


def extract_record_features(record_entries: DataFrame) -> DataFrame:
    """Replace ``marc`` with ``traits``: hashed values of the subfields that distinguish editions of a work."""
    subfields = [(marc.TITLE_TAG, "a"), (marc.TITLE_TAG, "b"), (marc.AUTHOR_TAG, "a")]
    subfields += [(marc.IMPRINT_TAG, code) for code in "abc"] + [
        (marc.EXTENT_TAG, code) for code in "ac"
    ]
    values = F.array(
        marc.isbns(),
        marc.network_numbers(),
        *(marc.subfield_values(*subfield) for subfield in subfields),
    )
    features = F.transform(
        values,
        lambda texts: F.transform(
            texts, lambda text: F.xxhash64(letters_and_digits(text))
        ),
    )
    return snapshot_catalog(record_entries).select(
        *record_entries.drop("marc").columns, features.alias("traits")
    )


def _with_agreements(pairs: DataFrame) -> DataFrame:
    def compare(left: Column, right: Column) -> Column:
        overlaps = F.arrays_overlap(left, right)
        return F.array(
            overlaps.cast("double"),
            (~overlaps & (F.size(left) > 0) & (F.size(right) > 0)).cast("double"),
        )

    return pairs.withColumn(
        "agreements", F.flatten(F.zip_with("traits", "lead_traits", compare))
    )


def predict_merges(pairs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the probability that two records are duplicates, based on ``traits`` and ``lead_traits``."""
    scored = model.transform(
        _with_agreements(pairs).withColumn(
            "features", array_to_vector(F.col("agreements"))
        )
    )
    score = (
        1 - vector_to_array(F.col("probability"))[0]
        if "probability" in scored.columns
        else F.lit(0.5)
    )
    return scored.select(*pairs.columns, F.round(score, SCORE_DIGITS).alias("score"))


def _auc_report(scored: DataFrame) -> DataFrame:
    """Return the class counts and ROC AUC. The AUC is null unless both classes are present."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="merged", numBins=0
    )
    auc = evaluator.evaluate(scored.withColumn("merged", F.col("label").cast("double")))
    counts = scored.agg(
        F.count_if("label").alias("n_true"),
        F.count_if(~F.col("label")).alias("n_false"),
    )
    return counts.withColumn(
        "area_under_roc", F.when(F.least("n_true", "n_false") > 0, auc)
    )


def merge_pair_score(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression on past merges and score candidate duplicates that share a stored fingerprint.

    Each record is paired only with the oldest record in its fingerprint group. With no training data, scores are 0.5.
    """
    data = Delivery(spark, data_dir)
    fingerprinted = (
        data.table("record_entries")
        .filter(F.col("fingerprint") != "")
        .select("id", "fingerprint", "marc")
    )
    id_ranges = fingerprinted.groupBy("fingerprint").agg(
        F.min("id").alias("lead_id"), F.max("id").alias("newest")
    )
    duplicate_groups = id_ranges.filter(F.col("newest") > F.col("lead_id")).drop(
        "newest"
    )
    candidates = lookup_join(
        fingerprinted, duplicate_groups, "fingerprint", "inner", spread_by="id"
    )
    records = materialize(
        extract_record_features(
            candidates.select(F.col("id").alias("sub_id"), "lead_id", "marc")
        )
    )

    is_lead = F.col("sub_id") == F.col("lead_id")
    leads = records.filter(is_lead).select(
        "lead_id", F.col("traits").alias("lead_traits")
    )
    pairs = lookup_join(
        records.filter(~is_lead), leads, "lead_id", "inner", spread_by="sub_id"
    )
    known_merges = (
        data.table("record_merges").distinct().withColumn("label", F.lit(True))
    )
    pairs = pairs.join(known_merges, ["lead_id", "sub_id"], "left").fillna(
        {"label": False}
    )
    pairs = pairs.withColumn("split", _assign_split("sub_id", PAIRS_TEST_STEP))

    examples = _with_agreements(pairs.filter(_in_split("train")))
    pattern_counts = examples.groupBy(
        "agreements", F.col("label").cast("int").alias("merged")
    ).count()
    train = materialize(pattern_counts).withColumn(
        "features", array_to_vector(F.col("agreements"))
    )
    estimator = LogisticRegression(
        labelCol="merged", weightCol="count", regParam=0.01, maxIter=25
    )
    model = Pipeline(stages=[] if train.isEmpty() else [estimator]).fit(train)
    with Workspace(spark, out_dir).publish("merge_pair_score") as out:
        out.export("model", model.save)
        out.write(
            "scores",
            predict_merges(pairs, model).select(
                "sub_id", "lead_id", "split", "label", "score"
            ),
        )
        out.write("report", _auc_report(out.read("scores").filter(_in_split("test"))))
    return out.read("scores")
