"""Job runners: writes, quarantine, gate and idempotent re-runs."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from urbangrid.plans import cells, hexlayer, requests
from urbangrid.sources import tables


def _fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def test_assign_job_writes_quarantine_then_enforces_gate(spark, tmp_path, data_root):
    d = os.path.join(data_root, "sf0.01")
    req, hexes = os.path.join(d, "service_requests.parquet"), os.path.join(d, "hex_features.parquet")
    out, quar = _fresh(tmp_path, "indexed"), _fresh(tmp_path, "quarantine")
    counts = cells.run_assign_request_cells(spark, req, hexes, out, quar)
    assert counts["unjoined"] == spark.read.parquet(quar).count() > 0
    assert spark.read.parquet(out).count() == tables.requests(spark, d).count()
    out2, quar2 = _fresh(tmp_path, "indexed"), _fresh(tmp_path, "quarantine")
    with pytest.raises(cells.JoinGateError):
        cells.run_assign_request_cells(spark, req, hexes, out2, quar2, threshold=0.0001)
    assert spark.read.parquet(quar2).count() == counts["unjoined"]
    assert not os.path.exists(out2)


def test_ingest_job_is_idempotent(spark, tmp_path, data_root):
    d = os.path.join(data_root, "odd")
    src = os.path.join(d, "service_requests.parquet")
    out, quar = _fresh(tmp_path, "valid"), _fresh(tmp_path, "invalid")
    first = requests.run_ingest(spark, src, out, quar)
    a = sorted(map(repr, spark.read.parquet(out).collect()))
    requests.run_ingest(spark, src, out, quar)
    b = sorted(map(repr, spark.read.parquet(out).collect()))
    assert first["valid"] == len(a) and a == b
    assert first["valid"] + first["quarantined"] == tables.requests(spark, d).count()
    assert any(n.startswith("creation_month=") for n in os.listdir(out))


def test_extract_job_writes_one_feature_per_line(spark, tmp_path, small_dir):
    out = _fresh(tmp_path, "res8")
    n = hexlayer.run_extract_hex_layer(spark, os.path.join(small_dir, "hex_features.parquet"), out, 8)
    lines = spark.read.text(out)
    assert lines.count() == n == hexlayer.extract_hex_layer(spark, small_dir).count()
    first = lines.select(F.get_json_object("value", "$.type").alias("t")).first()
    assert first.t == "Feature"
