"""Save/load round-trip tests for every corpus model type."""

from dataclasses import asdict

import numpy as np
import pytest

from delaycast.llm.deobfuscation import Restorer
from delaycast.llm.fingerprints import Fingerprinter
from delaycast.llm.language import LanguageModel
from delaycast.llm.quality import QualityModel
from delaycast.llm.saved_models import load_fitted_model, save_fitted_model
from delaycast.llm.toxicity import ToxicityModel
from tests.llm.support import documents, edge_case_rows, generate_text


def test_models_round_trip_and_overwrite_previous_save(spark, tmp_path):
    restorer = Restorer.fit(documents(spark, [(1, generate_text(1, 50))]))
    models = [
        QualityModel(np.linspace(-1, 1, 9, dtype=np.float32), 0.25),
        ToxicityModel(restorer, np.arange(9, dtype=np.uint8), np.array([0.5, -3.0])),
        LanguageModel(["de", "en"], np.eye(2, dtype=np.float32)),
        LanguageModel([], np.zeros((0, 4), np.float32)),
    ]
    for model in models:
        save_fitted_model(spark, model, str(tmp_path))
        loaded = load_fitted_model(spark, type(model), str(tmp_path))
        np.testing.assert_equal(asdict(loaded), asdict(model))
    with pytest.raises(ValueError, match="QualityModel"):
        load_fitted_model(spark, QualityModel, str(tmp_path))


def test_loaded_fingerprinter_produces_same_digests(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    fitted = Fingerprinter.fit(docs)
    save_fitted_model(spark, fitted, str(tmp_path))
    loaded = load_fitted_model(spark, Fingerprinter, str(tmp_path))
    digests = docs.select(
        fitted.fingerprint("text"), loaded.fingerprint("text")
    ).collect()
    assert len(digests) == len(edge_case_rows()) and all(
        expected == actual for expected, actual in digests
    )
