"""Compare every query that has a SQL definition with that SQL, on realistic and edge-case inputs."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from gridstar.plans import definitions
from gridstar.plans.dashboards import queries as dashboards
from gridstar.plans.finish import queries as finish
from gridstar.plans.loads import queries as loads
from gridstar.plans.points import queries as points
from gridstar.plans.quality import queries as quality
from tests.support import assert_matches_sql, write_inputs

STATEMENTS = definitions.load(definitions.DEFINITIONS_DIR)
QUERIES = {
    path.stem: query
    for path in sorted(definitions.DEFINITIONS_DIR.rglob("*.sql"))
    if (
        query := getattr(
            import_module(f"gridstar.plans.{path.parent.name}.queries"), path.stem, None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small inputs."""

    def compare_with_sql(name: str, inputs: str) -> None:
        input_dir = sample if inputs == "sample" else awkward
        assert_matches_sql(QUERIES[name](spark, input_dir), STATEMENTS[name], input_dir)

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["inputs"]): executor.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, inputs):
    comparisons[name, inputs].result()


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (loads.analysis_report, 9 + 4),
        (quality.star_orphans, 5),
        (quality.driver_crosswalk, 0),
        (dashboards.race_time_counts_approx, 1),
        (finish.complete_case_loss, 43),
        (finish.ols_coefficients, 12),
        (finish.numeric_vif, 0),
        (finish.design_features, 0),
        (finish.lasso_path, 0),
        (finish.ols_diagnostics, 0),
        (points.points_forecast, 0),
    ],
)
def test_empty_inputs_return_only_fixed_rows(spark, tmp_path, query, size):
    assert len(query(spark, write_inputs(tmp_path)).collect()) == size
