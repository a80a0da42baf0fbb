from riskframe.operators import training as T


def test_mean_importance_ignores_folds_that_did_not_use_a_feature(spark):
    per_fold = spark.createDataFrame(
        [("amount_std", 1, 10.0), ("amount_std", 4, 20.0), ("fail_rate", 2, 3.0), ("fail_rate", 3, 5.0),
         ("fail_rate", 5, 1.0)],
        "feature string, fold int, gain double",
    )
    got = {r.feature: (r.gain_importance, r.n_folds) for r in T.mean_importance(per_fold).collect()}
    assert got == {"amount_std": (15.0, 2), "fail_rate": (3.0, 3)}
    top = [r.feature for r in T.top_features(T.mean_importance(per_fold), k=1).collect()]
    assert top == ["amount_std"]


def test_class_weights_cover_every_fold(spark):
    folded = spark.createDataFrame([(1, 1, 1), (2, 0, 1), (3, 0, 2), (4, 0, 3)], "id_user long, is_fraud int, fold int")
    got = {r.fold: (r.train_pos, r.train_neg, r.scale_pos_weight) for r in T.class_weights(folded).collect()}
    assert got[1] == (0, 2, 2.0)
    assert got[2] == (1, 2, 2.0)
    assert got[4] == (1, 3, 3.0) and got[5] == (1, 3, 3.0)
