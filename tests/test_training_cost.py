"""Boosting samples rows in JIT-compiled code and reuses cached blocks across trees."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from shelfmart.models import boosting
from shelfmart.models.classifier import ClassifierSettings
from shelfmart.models.row_samples import count_samples
from shelfmart.models.training_set import TrainingSet
from tests.rows import values

JIT_METHOD_SIZE_LIMIT = 8_000


def test_sampling_codegen_stays_under_jit_method_size_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    seeds = {f"sample_{seed}": seed for seed in range(150)}
    count_samples(session.range(10), seeds, 0.8).explain("codegen")
    generated_code = capsys.readouterr().out
    assert generated_code.count(".nextDouble()") == len(seeds)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_METHOD_SIZE_LIMIT
    )


@pytest.mark.parametrize("rank", [0, 50, 99])
def test_row_is_not_sampled_when_random_value_equals_fraction(spark, rank):
    df = spark.range(100).selectExpr("0 AS cell")
    random_values = sorted(values(df.select(F.rand(7).alias("lot")), "lot"))
    assert values(count_samples(df, {"drawn": 7}, random_values[rank]), "drawn") == [
        rank
    ]


def test_trees_reuse_cached_blocks_without_changing_the_model(spark, monkeypatch):
    df = spark.range(2_000).selectExpr(
        "id % 31 AS x", "int(pmod(hash(id), 40) < id % 31) AS y"
    )
    training_set = TrainingSet(df, ["x"], "y")
    settings = ClassifierSettings(trees=6, depth=2)
    with patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        shared_cache_model = boosting.fit_boosted_classifier(
            training_set, settings, 0.8
        )
    assert [call.args[0].is_cached for call in persist_spy.call_args_list] == [
        False,
        False,
    ]

    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 1)
    assert (
        boosting.fit_boosted_classifier(training_set, settings, 0.8)
        == shared_cache_model
    )
