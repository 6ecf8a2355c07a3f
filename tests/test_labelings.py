import pytest

from linkfold.jobs.validation import CheckResult, cross_validate
from linkfold.operators import labelings
from tests import graphs
from tests.graphs import rows_by_key
from tests.sandbox import parametrize_limits

pytestmark = pytest.mark.concurrent

EDGES = [(1, 2), (2, 3), (5, 4), (6, 6)]


@parametrize_limits
def test_classifies_chains_as_resolved_dangling_or_cyclic(spark, limits):
    pointers = dict(graphs.path(range(70)) + [(69, 69)])
    pointers |= graphs.path(range(100, 133))
    pointers |= (
        graphs.ring(range(200, 208)) + graphs.ring([210, 211, 212]) + [(220, 200)]
    )
    expected = {n: ("resolved", 69, 69 - n) for n in range(70)}
    expected |= {n: ("dangling", 132, 132 - n) for n in range(100, 132)}
    expected |= {n: ("cycle", None, None) for n in pointers if n >= 200}
    assert (
        rows_by_key(labelings.resolve_chains(labelings.as_labeling(spark, pointers)))
        == expected
    )


def test_deduplicate_claims_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match=r"missing: \['component_id'\]"):
        labelings.deduplicate_claims(
            spark.range(1).selectExpr("id AS row_id", "'x' AS labeler", "id AS node")
        )


def test_validation_passes_matching_labelings_and_skips_empty_labeling(
    edge_table, tmp_path
):
    validation = cross_validate(
        edge_table(EDGES), graphs.labels(EDGES), str(tmp_path), external=[]
    )
    assert validation.passed and validation.main_iterations >= 1
    assert [check.checked for check in validation.checks] == [True, True, True, False]


def test_failed_check_exports_mismatched_nodes(spark, edge_table, tmp_path):
    def faulty_labeler(_):
        return [
            ("10", "10"),
            ("1", "1"),
            ("2", "1"),
            ("3", "2"),
            ("4", "4"),
            ("5", "4"),
        ]

    validation = cross_validate(
        edge_table(EDGES), graphs.labels(EDGES), str(tmp_path), faulty_labeler
    )
    assert [check for check in validation.checks if not check.ok] == [
        CheckResult("external_vs_main", True, False, 3)
    ]
    mismatches_df = spark.read.csv(str(tmp_path / "external_vs_main"), header=True)
    assert mismatches_df.collect() == [
        ("3", "2", "1"),
        ("6", None, "6"),
        ("10", "10", None),
    ]
