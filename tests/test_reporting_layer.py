from collections import Counter

import pytest

from larder.plans import reporting_layer
from larder.sinks.releases import latest_release, read_release, release_tables
from tests.conftest import data_folder


def test_links_are_counted_over_one_release(spark, tmp_path):
    folder, root = data_folder("odd"), str(tmp_path)
    reporting_layer.release_reporting_layer(spark, root, folder)
    tables = read_release(spark, root)
    found = {(r.fact, r.key_column): r[2:] for r in reporting_layer.release_links(tables).collect()}
    for fact in reporting_layer.FACTS:
        rows = tables[fact].collect()
        for key in [c for c in tables[fact].columns if c.endswith("_KEY")]:
            used = Counter(row[key] for row in rows)
            keys = [row[0] for row in tables[reporting_layer.DIMENSION_OF[key]].select(key).collect()]
            assert len(keys) == len(set(keys))
            assert found.pop((fact, key)) == (len(rows), sum(used[k] for k in keys), used[None], len(keys),
                                              sum(k not in used for k in keys))
    assert not found


def test_a_failed_build_leaves_the_last_release(spark, tmp_path):
    root = str(tmp_path)
    assert read_release(spark, root) == {}
    release_tables(spark, root, {"a": lambda done: spark.range(3), "b": lambda done: done["a"].where("id > 0")})

    def fail(done):
        raise RuntimeError("no such source")

    with pytest.raises(RuntimeError):
        release_tables(spark, root, {"a": lambda done: spark.range(9), "b": fail})
    assert {name: table.count() for name, table in read_release(spark, root).items()} == {"a": 3, "b": 2}
    release_tables(spark, root, {"a": lambda done: spark.range(5)})
    assert latest_release(spark, root).release == 2 and read_release(spark, root)["a"].count() == 5
