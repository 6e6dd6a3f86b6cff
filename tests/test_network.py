"""Store clusters and archive rules on small rows made up for the test."""

from storeworks.operators import views
from storeworks.operators.components import connected_components
from storeworks.operators.graph import store_service_clusters
from storeworks.sources.tables import Db

from .test_small_rows import _frame


def _db(spark, **tables):
    from storeworks.sources.schema import ALL_TABLES

    return Db(**{name: _frame(spark, name, tables.get(name, [])) for name in Db.__dataclass_fields__ if name in ALL_TABLES})


def test_long_chain_of_stores_is_one_cluster(spark):
    chain = [{"id": 2 * i + k, "store_id": i + k, "assigned_specialist_id": i} for i in range(1, 300) for k in (0, 1)]
    lone = [{"id": 9000, "store_id": 900, "assigned_specialist_id": 900}]
    rows = store_service_clusters(_db(spark, service_tasks=chain + lone)).collect()
    assert {(r.cluster_id, r.cluster_size) for r in rows} == {(1, 300), (900, 1)}
    assert len(rows) == 301


def test_components_of_odd_links(spark):
    links = spark.createDataFrame([(5, 3), (3, 5), (3, 3), (None, 1), (8, 7), (7, 3), (20, 21)], "x long, y long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {3: 3, 5: 3, 7: 3, 8: 3, 20: 20, 21: 20}
    assert connected_components(links.limit(0)).count() == 0


def test_archive_holds_assigned_and_closed_tasks(spark):
    tasks = [{"id": i, "title": f"T{i}", "store_id": 1, "status": s, "assigned_specialist_id": sp}
             for i, (s, sp) in enumerate([("completed", 100), ("closed", None), ("new", None), ("in_progress", None),
                                          ("cancelled", 100), (None, 100), ("closed", 999)])]
    db = _db(spark, service_tasks=tasks, stores=[{"id": 1, "name": "A"}],
             specialists=[{"id": 100, "first_name": "Cy", "last_name": "Ray", "specialization_id": 1}],
             specializations=[{"id": 1, "name": "Plumbing"}])
    rows = views.tasks_archive(db).collect()
    assert len(rows) == 3 and all("A" in tuple(r) for r in rows)
    assert sum("Plumbing" in tuple(r) for r in rows) == 1
