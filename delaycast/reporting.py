"""Logging of job metrics, such as rejected rows or model accuracy, as one JSON line per report."""

import json
import logging
from typing import Any

LOGGER = logging.getLogger("delaycast.report")


def report(job: str, **figures: Any) -> dict[str, Any]:
    """Log a job's metrics and return them."""
    message = json.dumps({"job": job, **figures}, default=str)
    LOGGER.info("%s", message, extra={"job": job, "figures": figures})
    return figures
