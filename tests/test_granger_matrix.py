"""The matrix of least p-values per ordered pair of variables."""

from orchard.plans import series


def test_least_rounded_p_value_of_each_pair(spark):
    tests = spark.createDataFrame(
        [
            (1, "a", "b", 1, 0.04004), (1, "a", "b", 2, 0.04001), (1, "b", "a", 1, 0.5), (1, "b", "a", 2, None),
            (2, "a", "b", 1, None), (2, "b", "a", 1, 0.00004),
        ],
        "series_key long, response string, predictor string, lag int, p_value double",
    )
    got = {(r.series_key, r.response, r.predictor): r.p_value for r in series.granger_matrix(tests, ["a", "b"]).collect()}
    assert got == {
        (1, "a_y", "a_x"): 1.0, (1, "a_y", "b_x"): 0.04, (1, "b_y", "a_x"): 0.5, (1, "b_y", "b_x"): 1.0,
        (2, "a_y", "a_x"): 1.0, (2, "a_y", "b_x"): None, (2, "b_y", "a_x"): 0.0, (2, "b_y", "b_x"): 1.0,
    }
