"""Test that models beat their baselines on held-out data, avoid label leakage, and work after reloading."""

from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel

from reshelve import Delivery
from reshelve.plans.models import (
    circ_modifier_predict,
    merge_pair_score,
    predict_merges,
    predict_modifiers,
    predict_prices,
    price_impute,
    extract_record_features,
)
from reshelve.statements import build_statement
from tests.brute_force import formats
from tests.support import (
    read_published_stage,
    read_table,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    write_delivery,
)

pytestmark = pytest.mark.usefixtures("checked_writes")


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def split_train_test(df):
    rows = collect_rows(df)
    return (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )


def test_modifier_model_halves_majority_class_error_rate(spark, sample, tmp_path):
    result_df = circ_modifier_predict(spark, sample, str(tmp_path))
    train, test = split_train_test(result_df)
    [(majority_label, _)] = Counter(row["label"] for row in train).most_common(1)
    accuracy = mean(row["predicted"] == row["label"] for row in test)
    baseline = mean(row["label"] == majority_label for row in test)
    assert 1 - accuracy <= (1 - baseline) / 2

    version = read_published_stage(spark, tmp_path, "circ_modifier_predict")
    assert collect_sorted_tuples(version.read("report")) == [
        pytest.approx((len(test), accuracy, baseline))
    ]
    rescored_df = predict_modifiers(
        Delivery(spark, sample).table("holdings"), version.read("model")
    )
    assert collect_sorted_tuples(
        rescored_df, "hseq", "predicted", "confidence"
    ) == collect_sorted_tuples(result_df, "hseq", "predicted", "confidence")


def test_price_model_beats_median_baseline(spark, sample, tmp_path):
    result_df = price_impute(spark, sample, str(tmp_path))
    train, test = split_train_test(result_df)
    median_price = median(row["price"] for row in train)
    error = median(abs(float(row["price"]) - row["predicted"]) for row in test)
    baseline = float(median(abs(row["price"] - median_price) for row in test))
    assert error <= 0.7 * baseline

    version = read_published_stage(spark, tmp_path, "price_impute")
    assert collect_sorted_tuples(version.read("report")) == [
        pytest.approx((len(test), error, baseline), rel=0.02)
    ]
    rescored_df = predict_prices(
        Delivery(spark, sample).table("holdings"), version.read("model")
    )
    assert collect_sorted_tuples(
        rescored_df, "hseq", "predicted"
    ) == collect_sorted_tuples(result_df, "hseq", "predicted")


def test_merge_model_meets_auc_threshold(spark, sample, tmp_path):
    _, test = split_train_test(merge_pair_score(spark, sample, str(tmp_path)))
    pos_scores, neg_scores = (
        [row["score"] for row in test if row["label"] == label]
        for label in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert auc >= 0.75

    version = read_published_stage(spark, tmp_path, "merge_pair_score")
    assert collect_sorted_tuples(version.read("report")) == [
        pytest.approx((len(pos_scores), len(neg_scores), auc))
    ]
    features_df = extract_record_features(
        Delivery(spark, sample).table("record_entries").select("id", "marc")
    )
    pairs_df = spark.createDataFrame(
        [(row["sub_id"], row["lead_id"]) for row in test], "id long, lead_id long"
    )
    pairs_df = pairs_df.join(features_df, "id").join(
        features_df.toDF("lead_id", "lead_traits"), "lead_id"
    )
    rescored_df = predict_merges(pairs_df, PipelineModel.load(version.path("model")))
    assert collect_sorted_tuples(rescored_df, "id", "score") == sorted(
        (row["sub_id"], row["score"]) for row in test
    )


def test_every_holding_gets_a_modifier_seen_in_training(spark, delivery):
    rows = collect_sorted_tuples(circ_modifier_predict(spark, delivery))
    shelved_holdings = run_sql(
        delivery, build_statement("shelved_holdings")
    ).to_pylist()
    labels = {
        row["hseq"]: row["mapped_to"] and row["mapped_to"].upper()
        for row in shelved_holdings
    }
    splits = {
        hseq: "unlabelled" if label is None else "train" if hseq % 5 else "test"
        for hseq, label in labels.items()
    }
    assert [row[:3] for row in rows] == [
        (hseq, splits[hseq], labels[hseq]) for hseq in sorted(labels)
    ]
    train_labels = {labels[hseq] for hseq in labels if splits[hseq] == "train"}
    assert all(
        predicted in train_labels and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )


def test_every_holding_gets_a_positive_price(spark, delivery):
    rows = collect_sorted_tuples(price_impute(spark, delivery))
    prices = {
        row["hseq"]: max(formats.price(row["l_price"]) or 0, 0) or None
        for row in read_table(delivery, "holdings")
    }
    splits = {
        hseq: "missing" if price is None else "train" if hseq % 5 else "test"
        for hseq, price in prices.items()
    }
    assert [row[:3] for row in rows] == [
        (hseq, splits[hseq], prices[hseq]) for hseq in sorted(prices)
    ]
    assert all(0 < row[3] < 1e7 for row in rows)


def test_records_are_scored_against_lowest_id_per_fingerprint(spark, delivery):
    groups = defaultdict(list)
    for entry in read_table(delivery, "record_entries"):
        groups[entry["fingerprint"] or None].append(entry["id"])
    merges = {
        (row["sub_id"], row["lead_id"]) for row in read_table(delivery, "record_merges")
    }
    pairs = sorted(
        (sub, min(ids))
        for fingerprint, ids in groups.items()
        if fingerprint
        for sub in sorted(ids)[1:]
    )
    rows = collect_sorted_tuples(merge_pair_score(spark, delivery))
    assert [row[:4] for row in rows] == [
        (*pair, "train" if pair[0] % 3 else "test", pair in merges) for pair in pairs
    ]
    assert all(0 <= row[4] <= 1 for row in rows)


@pytest.mark.parametrize(
    "job, answer",
    [
        (circ_modifier_predict, {"l_location": "Tool Shed"}),
        (price_impute, {"l_price": "999"}),
    ],
)
def test_predictions_are_independent_of_row_order_and_test_labels(
    spark, tiny, tmp_path, job, answer
):
    modified = [
        holding | answer if holding["hseq"] % 5 == 0 else holding
        for holding in read_table(tiny, "holdings")
    ]
    input_dirs = [write_delivery(tmp_path, holdings=modified[::-1]), tiny]
    assert collect_sorted_tuples(
        job(spark, input_dirs), "hseq", "predicted"
    ) == collect_sorted_tuples(job(spark, tiny), "hseq", "predicted")


@pytest.mark.parametrize(
    "sub_id, merged, score", [(3, True, 0.5), (2, True, 1.0), (2, False, 0.0)]
)
def test_pairs_are_scored_with_empty_or_single_row_training_set(
    spark, tmp_path, sub_id, merged, score
):
    entries = [
        {"id": record_id, "deleted": False, "fingerprint": "same"}
        for record_id in (1, sub_id)
    ]
    input_dir = write_delivery(
        tmp_path,
        record_entries=entries,
        record_merges=[{"lead_id": 1, "sub_id": sub_id}] * merged,
    )
    assert collect_sorted_tuples(merge_pair_score(spark, input_dir), "score") == [
        (score,)
    ]


def test_models_train_on_single_labelled_holding(spark, tiny, tmp_path):
    input_dirs = [
        write_delivery(
            tmp_path,
            holdings=[
                {"hseq": 1, "l_location": "Tool Shed", "l_price": "4"},
                {"hseq": 2},
            ],
        ),
        tiny,
    ]
    assert (
        collect_sorted_tuples(circ_modifier_predict(spark, input_dirs), "predicted")
        == [("KIT",)] * 2
    )
    assert (
        collect_sorted_tuples(price_impute(spark, input_dirs), "predicted")
        == [(4.0,)] * 2
    )


def test_models_handle_high_cardinality_features(spark, tmp_path):
    def to_code(number):
        return "".join(chr(ord("A") + int(digit)) for digit in str(number))

    price_rows = [
        {"hseq": n, "l_location": to_code(n % 2001), "l_price": str(5 + n % 2001 % 50)}
        for n in range(20_010)
    ]
    _, test = split_train_test(
        price_impute(spark, write_delivery(tmp_path / "prices", holdings=price_rows))
    )
    assert max(abs(float(row["price"]) - row["predicted"]) for row in test) < 1

    modifier_rows = [
        {"hseq": n, "l_call_num": to_code(n % 601), "l_location": to_code(n % 601 % 7)}
        for n in range(6010)
    ]
    lookups = [
        {
            "entry_no": n,
            "kind": "location_map",
            "name": to_code(n),
            "mapped_to": to_code(n),
        }
        for n in range(7)
    ]
    _, test = split_train_test(
        circ_modifier_predict(
            spark, write_delivery(tmp_path, holdings=modifier_rows, lookups=lookups)
        )
    )
    assert all(row["predicted"] == row["label"] for row in test)
