"""Brute-force reference implementations of logic that can't be expressed in SQL."""

import io
import itertools
import math
import re
import zipfile
from collections.abc import Sequence

import pyarrow.parquet as pq

from pairsignal.sources.events import EVENT_COLUMNS


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_archive(archive: dict | None) -> tuple[str, list[list[str]]]:
    """Return an archive's status and its lines split into fields."""
    if archive is None:
        return "missing", []
    if archive["http_status"] != 200:
        return "http_error" if archive["http_status"] else "no_answer", []
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"] or b""))
        text = zip_file.read(zip_file.infolist()[0]).decode()
    except UnicodeDecodeError:
        return "bad_text", []
    except Exception:
        return "bad_zip", []
    lines = [line.split("\t") for line in re.split("\r?\n", text) if line]
    return ("ok", lines) if lines and len(lines[0]) >= 35 else ("bad_text", [])


def decode(archives: list[dict]) -> list[dict]:
    """Return the events from all readable archives, each with its URL and row number."""
    events = []
    for archive in archives:
        for row_no, fields in enumerate(parse_archive(archive)[1], 1):
            values = [
                (fields[index] or None) if index < len(fields) else None
                for index in (1, 7, 17, 30, 31, 32, 34)
            ]
            events.append(
                {
                    "url": archive["url"],
                    "row_no": row_no,
                    **dict(zip(EVENT_COLUMNS, values)),
                }
            )
    return events


def auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute ROC AUC by comparing every positive with every negative."""
    positives, negatives = (
        [score for score, label in zip(scores, labels) if label == target]
        for target in (1, 0)
    )
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        concordant / len(positives) / len(negatives)
        if positives and negatives
        else None
    )


class Model:
    """A reference tree ensemble, evaluated by traversing each tree node by node."""

    def __init__(self, base_margin: float, nodes: list[dict]) -> None:
        self.base_margin = base_margin
        self.nodes = {node["node_id"]: node for node in nodes}
        self.roots = [node for node in nodes if node["node_depth"] == 0]
        self.tested = sorted({node["feature_no"] for node in nodes} - {-1})

    def value(self, inputs: Sequence[float], known) -> float:
        """Return the expected log-odds given only the features whose indices are in ``known``."""
        return self.base_margin + sum(
            self._expected(root, inputs, known) for root in self.roots
        )

    def margin(self, inputs: Sequence[float]) -> float:
        return self.value(inputs, self.tested)

    def shapley(self, inputs: Sequence[float]) -> list[float]:
        """Compute exact Shapley values from each feature's marginal contribution to every subset of the others."""
        n_features = len(self.tested)
        subsets = [
            frozenset(subset)
            for size in range(n_features + 1)
            for subset in itertools.combinations(self.tested, size)
        ]
        subset_values = {subset: self.value(inputs, subset) for subset in subsets}
        shap_values = [0.0] * len(inputs)
        for feature, subset in itertools.product(self.tested, subsets):
            if feature not in subset:
                contribution = subset_values[subset | {feature}] - subset_values[subset]
                shap_values[feature] += (
                    contribution / n_features / math.comb(n_features - 1, len(subset))
                )
        return shap_values

    def _expected(self, node: dict, inputs: Sequence[float], known) -> float:
        if node["feature_no"] == -1:
            return node["leaf_value"]
        left = self.nodes[node["left_id"]]
        right = self.nodes[node["right_id"]]
        if node["feature_no"] in known:
            return self._expected(
                left if inputs[node["feature_no"]] <= node["threshold"] else right,
                inputs,
                known,
            )
        return (
            sum(
                child["cover"] * self._expected(child, inputs, known)
                for child in (left, right)
            )
            / node["cover"]
        )
