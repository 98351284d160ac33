"""The final model's run record leads back to a model that loads."""

from __future__ import annotations

from churnscope.operators import models as MD
from churnscope.plans import jobs


def test_final_model_loads_from_its_record(spark, sf0001, scratch_dir):
    record = jobs.persist_final_model(spark, sf0001, scratch_dir).first()
    saved = MD.SavedModel(path=record.model_path, kind=record.model_name, sha256=record.model_sha256)
    model, spec = MD.load_model(spark, saved)
    assert model is not None and spec is not None
    written = spark.read.json(f"{scratch_dir}/run_record").first()
    assert written.model_sha256 == record.model_sha256
