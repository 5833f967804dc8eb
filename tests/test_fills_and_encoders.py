"""Tests for imputers and encoders against hand-computed values."""

from aquifer.functions.bins import Bins
from aquifer.operators import encode, impute
from aquifer.operators.binned_fill import BinnedFill, FillRule
from aquifer.operators.columns import create_literal_df
from aquifer.operators.filters import equals, overwrite_where
from tests.support import NAN, assert_same_rows, column

X_BINS = Bins("x", (0, 10, 20, 30))


def make_keyed_df(spark, rows, columns_ddl):
    return create_literal_df(
        spark,
        [(key, *row) for key, row in enumerate(rows)],
        f"row_index bigint, {columns_ddl}",
    )


def test_range_identity_fills_only_rows_with_one_missing_value(spark):
    rows = [
        (2.0, 10.0, None),
        (NAN, 10.0, 8.0),
        (2.0, None, 8.0),
        (None, None, 8.0),
        (9.0, 1.0, 5.0),
    ]
    df = make_keyed_df(spark, rows, "low double, high double, width double")
    filled_df = impute.fill_from_range_identity(df, "low", "high", "width")
    assert [row[1:] for row in sorted(filled_df.collect())] == [
        (2.0, 10.0, 8.0)
    ] * 3 + rows[3:]


def test_median_fill_casts_integer_columns_to_double(spark):
    df = make_keyed_df(
        spark,
        [(1, None), (2, None), (3, None), (4, None), (None, None)],
        "x bigint, none int",
    )
    filled_df = impute.fill_median(df, ["x", "none"])
    assert column(filled_df, "x") == [1, 2, 3, 4, 2.5] and set(
        column(filled_df, "none")
    ) == {None}
    assert filled_df.dtypes[1:] == [("x", "double"), ("none", "double")]


def test_most_frequent_fill_breaks_ties_by_code_point(spark):
    df = make_keyed_df(spark, [("😀",), ("～",), ("😀",), ("～",), (None,)], "x string")
    assert column(impute.fill_most_frequent(df, ["x"]), "x")[-1] == "～"


def test_group_mean_fill_skips_rows_with_null_group_key(spark, any_size):
    rows = [("a", 1.0), ("a", 3.0), ("a", NAN), ("b", None), (None, 7.0), (None, None)]
    filled_df = impute.fill_group_mean(
        make_keyed_df(spark, rows, "k string, x double"), "x", ["k"]
    )
    assert column(filled_df, "x") == [1.0, 3.0, 2.0, None, 7.0, None]


def test_binned_mean_requires_bin_with_non_null_values(spark):
    rows = [
        (1.0, 10.0),
        (9.0, 20.0),
        (0.0, NAN),
        (15.0, None),
        (None, 7.0),
        (None, None),
        (30.0, None),
    ]
    df = make_keyed_df(spark, rows, "x double, y double")
    imputer = BinnedFill.fit(df, [FillRule("y", (X_BINS,))])
    assert column(imputer.transform(df), "y") == [
        10.0,
        20.0,
        15.0,
        None,
        7.0,
        None,
        None,
    ]


def test_binned_majority_fills_zero_for_ties_and_empty_bins(spark):
    flags_by_x = {
        5.0: [1.0, 1.0, 0.0, None],
        15.0: [1.0, 0.0, None],
        25.0: [None],
        None: [None],
    }
    df = make_keyed_df(
        spark,
        [(x, flag) for x in flags_by_x for flag in flags_by_x[x]],
        "x double, flag double",
    )
    imputer = BinnedFill.fit(df, [FillRule("flag", (X_BINS,), majority=True)])
    assert column(imputer.transform(df), "flag") == [1, 1, 0, 1, 1, 0, 0, 0, None]


def test_later_rules_use_values_imputed_by_earlier_rules(spark):
    rows = [
        (1.0, 15.0, 100.0),
        (1.0, None, 300.0),
        (None, 99.0, 900.0),
        (1.0, None, None),
        (25.0, None, 700.0),
    ]
    df = make_keyed_df(spark, rows, "x double, y double, z double")
    rules = [FillRule("y", (X_BINS,)), FillRule("z", (Bins("y", (0, 10, 20)),))]
    assert column(BinnedFill.fit(df, rules).transform(df), "z") == [
        100.0,
        300.0,
        900.0,
        200.0,
        700.0,
    ]
    assert column(BinnedFill.fit(df.limit(0), rules).transform(df), "z")[3] is None


def test_overwrite_replaces_values_only_where_condition_is_true(spark):
    df = make_keyed_df(
        spark, [(0, 12.0), (1, None), (None, 12.0)], "flag int, height double"
    )
    assert column(
        overwrite_where(df, equals("flag", 0), ["height"], 0.0), "height"
    ) == [0.0, None, 12.0]


def test_factorize_assigns_codes_in_order_of_first_appearance(spark, any_size):
    df = make_keyed_df(spark, [("b",), (None,), ("a",), ("b",), ("",)], "x string")
    encoded_df = encode.factorize(df, "x", "row_index", "code", share="share")
    assert column(encoded_df, "code") == [0, -1, 1, 0, 2]
    assert column(encoded_df, "share") == [0.5, None, 0.25, 0.5, 0.25]


def test_reloaded_label_dictionary_decodes_original_labels(spark, any_size, tmp_path):
    labels = ["low", "", "Low", "😀", "～", "Low", *map(str, range(20))]
    df = make_keyed_df(spark, [(label,) for label in [*labels, None]], "x string")
    dictionary = encode.LabelDictionary.fit(df, ["x"])
    dictionary.save(str(tmp_path))
    encoded_df = dictionary.encode(df, "x", "number")
    assert column(encoded_df, "number") == [
        *(sorted(set(labels)).index(label) for label in labels),
        None,
    ]
    decoded_df = encode.LabelDictionary.load(spark, str(tmp_path)).decode(
        encoded_df, "number", "again"
    )
    assert column(decoded_df, "again") == [*labels, None]


def test_high_cardinality_dictionary_assigns_codes_in_sorted_order(spark):
    cardinality = encode.LOW_CARDINALITY_LIMIT + 500
    entries = encode.LabelDictionary.fit(spark.range(cardinality), ["id"]).entries.table
    assert_same_rows(entries, enumerate(sorted(map(str, range(cardinality)))))


def test_slot_counts_distinguish_all_null_slots_from_zero_count(spark):
    df = make_keyed_df(
        spark, [("x", "x"), ("X", None), (None, None)], "a string, b string"
    )
    args = ("row_index", ["a", "b"], "usage", "n")
    expected_dense = [
        (0, "x", 2),
        (0, "X", 0),
        (1, "x", 0),
        (1, "X", 1),
        (2, "x", None),
        (2, "X", None),
    ]
    assert_same_rows(encode.dense_slot_counts(df, *args), expected_dense)
    assert_same_rows(
        encode.sparse_slot_counts(df, *args), [row for row in expected_dense if row[2]]
    )
    assert encode.dense_slot_counts(df.filter("a IS NULL"), *args).isEmpty()


def test_one_hot_handles_nulls_unseen_values_and_all_null_columns(spark, any_size):
    training_df = make_keyed_df(
        spark, [(value, None) for value in "abcb"], "x string, none string"
    )
    scoring_df = make_keyed_df(
        spark, [("c", "q"), ("z", None), (None, None)], "x string, none string"
    )
    assert_same_rows(
        encode.one_hot_positions(scoring_df, "row_index", ["x", "none"], training_df),
        [
            (0, "x", 3, 2),
            (1, "x", 3, None),
            (2, "x", 3, 1),
            *((key, "none", 0, None) for key in range(3)),
        ],
    )
