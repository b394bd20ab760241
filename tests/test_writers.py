"""Writers: partial rewrites leave other studies untouched; written shapes."""

import glob
import hashlib
import json
import os
import tempfile

from pyspark.sql import functions as F
from beepframe.operators import similarity as S
from beepframe.plans import descriptives as D
from beepframe.plans import quality as Q
from beepframe.plans import similarity as SP
from beepframe.sources.tables import Tables


def _digests(path, study):
    files = sorted(glob.glob(os.path.join(path, f"dataset_id={study}", "*")))
    return {os.path.basename(f): hashlib.sha256(open(f, "rb").read()).hexdigest() for f in files}


def test_rerun_replaces_only_requested_studies(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    t = Tables(spark, root)
    store = tempfile.mkdtemp(prefix="reports-")
    D.write_item_reports(D.item_documents(spark, root), store)
    studies = sorted(os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(store, "dataset_id=*")))
    assert len(studies) >= 2
    target, other = studies[0], studies[1:]
    before = {s: _digests(store, s) for s in other}
    ids = spark.createDataFrame([(target,), ("9999",)], "dataset_id string")
    out = D.rerun_descriptives(t.answers, t.coding_sheet, t.studies, ids, report_path=store)
    assert {s: _digests(store, s) for s in other} == before
    rows = out.collect()
    assert {r.dataset_id for r in rows if not r.unknown} == {target}
    assert [r.dataset_id for r in rows if r.unknown] == ["9999"]
    index = {(r.dataset_id, r.item) for r in D.item_index(spark, store).collect()}
    assert {r.item for r in rows if not r.unknown} == {i for d, i in index if d == target}


def test_reports_write_explicit_nulls(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    store = tempfile.mkdtemp(prefix="reports-")
    D.write_item_reports(D.item_documents(spark, root), store)
    line = open(sorted(glob.glob(os.path.join(store, "dataset_id=*", "*.json")))[0]).readline()
    doc = json.loads(line)
    assert {"icc", "person_dots", "stats", "mode_counts", "excluded_reasons"} <= set(doc)
    assert len(doc["stats"]["mean"]["kde"]) == 100


def test_panel_write_skips_studies_with_errors(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    t = Tables(spark, root)
    from beepframe.plans.sessions import harmonised_panel

    panel = harmonised_panel(t.answers)
    findings = Q.panel_findings(t.answers, t.coding_sheet, t.studies)
    blocked_expect = {r.dataset_id for r in findings.filter(F.col("severity") == "error").collect()}
    path = tempfile.mkdtemp(prefix="panel-") + "/panel"
    blocked = {r.dataset_id for r in Q.write_panel(panel, findings, path).collect()}
    written = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(path, "dataset_id=*"))}
    assert blocked == blocked_expect
    assert not (written & blocked)
    assert written == {r.dataset_id for r in panel.select("dataset_id").distinct().collect()} - blocked


def test_refreshed_cache_needs_no_second_refresh(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    t = Tables(spark, root)
    items = S.item_texts(t.metadata_docs)
    path = tempfile.mkdtemp(prefix="cache-") + "/v2"
    SP.write_cache_version(SP.refreshed_cache(items, t.embedding_cache), path)
    new_cache = spark.read.parquet(path)
    plan = S.refresh_plan(items, new_cache)
    assert {r.action for r in plan.select("action").distinct().collect()} == {"keep"}
    norms = new_cache.select(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x).alias("n2")).collect()
    assert all(abs(r.n2 - 1.0) < 1e-4 for r in norms)


def test_publish_panel_writes_static_table_beside_it(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    path = tempfile.mkdtemp(prefix="publish-") + "/panel"
    blocked = {r.dataset_id for r in Q.publish_panel(spark, root, path).collect()}
    panel_studies = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(path, "dataset_id=*"))}
    static_studies = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(path + "_static", "dataset_id=*"))}
    assert panel_studies and static_studies
    assert not (panel_studies & blocked) and not (static_studies & blocked)


def test_neighbour_report_and_manifest(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    lists, manifest = SP.neighbour_report(spark, root)
    path = tempfile.mkdtemp(prefix="neighbours-")
    SP.write_neighbour_report(lists, manifest, path)
    m = json.loads(open(glob.glob(os.path.join(path, "manifest", "*.json"))[0]).readline())
    assert m["model"] == "encoder-v1" and m["k"] == 10 and m["n_items"] == lists.count()
    docs = [json.loads(line) for f in glob.glob(os.path.join(path, "neighbors", "dataset_id=*", "*.json")) for line in open(f)]
    assert len(docs) == m["n_items"] and all(len(d["neighbors"]) <= 10 for d in docs)
