"""Reports on feeds without a row."""
import pytest
from larder.plans.warehouse import jobs as warehouse
from larder.sources import tables
from tests.test_prices import write


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in tables.SCHEMAS:
        write(spark, path, name, [])
    return str(path)


def test_an_empty_dataset_fails_its_checks(spark, empty_dir):
    assert [tuple(r) for r in warehouse.product_checks(spark, empty_dir).collect()] == [("all", "dataset", "FAIL", 0.0, 0)]
