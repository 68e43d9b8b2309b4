"""Save and load fitted corpus models so that later crawls are scored consistently with the first.

The quality, toxicity and language models, the restorer and the fingerprinter are dataclasses of
arrays whose size does not depend on the corpus. Each array is stored in ``.npy`` format as one row
of a published table. Nothing is pickled, so loading a model cannot execute stored code.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from delaycast.sources.published import publish_table, read_published
from delaycast.sources.tables import create_small_dataframe

Fitted = TypeVar("Fitted")


def save_fitted_model(spark: SparkSession, model: object, folder: str) -> None:
    """Publish ``model`` as the current version in ``folder``."""
    parts = _serialize_parts(model, type(model).__name__)
    publish_table(
        create_small_dataframe(spark, parts, "part string, content binary"), folder
    )


def load_fitted_model(
    spark: SparkSession, model_class: type[Fitted], folder: str
) -> Fitted:
    """Load the current model from ``folder``, raising ``ValueError`` on a model type mismatch."""
    parts = dict(read_published(spark, folder).collect())
    return _deserialize_parts(model_class, model_class.__name__, parts)


def _serialize_parts(value: object, name: str) -> Iterator[tuple[str, bytes]]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _serialize_parts(
                getattr(value, field.name), f"{name}.{field.name}"
            )
    else:
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        yield name, buffer.getvalue()


def _deserialize_parts(
    target_type: type[Fitted], name: str, parts: Mapping[str, bytes]
) -> Fitted:
    if is_dataclass(target_type):
        return target_type(
            *(
                _deserialize_parts(field.type, f"{name}.{field.name}", parts)
                for field in fields(target_type)
            )
        )
    if name not in parts:
        raise ValueError(f"the saved model has no {name}")
    array = np.load(io.BytesIO(parts[name]), allow_pickle=False)
    return array if target_type is np.ndarray else array.tolist()
