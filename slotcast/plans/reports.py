"""Job summary reports, written as JSON alongside the job output and to the log."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, fields
from typing import Any

from slotcast.functions.metrics import score_from_r2
from slotcast.models.blending import Blend
from slotcast.sources.folders import Folder

REPORT_FILE = "_report.json"
_log = logging.getLogger("slotcast")


def write_report(folder: Folder, report: dict[str, Any]) -> None:
    folder.write_json(REPORT_FILE, report)
    _log.info("%s", json.dumps(report))


def read_report(folder: Folder) -> dict[str, Any]:
    return folder.content().read_json(REPORT_FILE)


def accuracy_metrics(r2: float | None) -> dict[str, float | None]:
    return {"r2": r2, "score": score_from_r2(r2)}


def blend_to_dict(blend: Blend) -> dict[str, Any]:
    return asdict(blend) | accuracy_metrics(blend.r2)


def blend_from_dict(blend_dict: dict[str, Any]) -> Blend:
    """Deserialize a `Blend` from the output of `blend_to_dict`."""
    return Blend(**{field.name: blend_dict[field.name] for field in fields(Blend)})
