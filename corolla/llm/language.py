"""Language identification with character language models learned from labelled texts.

Each language's interpolated Kneser-Ney model gives every word a cost; a text gets the
language with the lowest cost per character.  How unusual that cost is for the
language decides whether the text is rejected, at a limit calibrated on labelled
texts that the models were not fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corolla.llm.arrow import map_batches
from corolla.llm.kneser_ney import END, START, CharacterModels, fit

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"


@dataclass
class LanguageModels:
    characters: CharacterModels
    typical: np.ndarray
    spread: np.ndarray
    limit: float
    sharpness: float


def _ngrams(order: int, batch: pa.RecordBatch) -> dict:
    """N-gram counts of a batch of texts, by language."""
    counts: dict[tuple[str, str], int] = {}
    pad = START * (order - 1)
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
        for word in LETTERS.findall((text or "").lower()):
            padded = pad + word + END
            for i in range(len(word) + 1):
                key = lang, padded[i : i + order]
                counts[key] = counts.get(key, 0) + 1
    return {"lang": [k[0] for k in counts], "gram": [k[1] for k in counts], "n": list(counts.values())}


def text_costs(models: CharacterModels, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Cost per character of each whole text under each language, and its number of characters (0: no letter)."""
    found = [LETTERS.findall(t.lower()) if t else [] for t in texts]
    number: dict[str, int] = {}
    words = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(found)), np.int64)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    costs, characters = np.zeros((len(texts), len(models.languages))), np.zeros(len(texts), np.int64)
    if len(words):
        distinct, parts = list(number), []
        for i in range(0, len(distinct), 20_000):
            parts.append(models.cost(distinct[i : i + 20_000]))
        cost, length = (np.concatenate(p) for p in zip(*parts, strict=True))
        has = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[has]
        characters[has] = np.add.reduceat(length[words], starts)
        for k in range(cost.shape[1]):
            costs[has, k] = np.add.reduceat(cost[:, k][words], starts) / characters[has]
    return costs, characters


def learn(labelled: DataFrame, per_language: int = 1000, order: int = 4, refused: float = 0.001) -> LanguageModels | None:
    """Models from (lang, text) rows; None if there is nothing to learn from.

    About ``per_language`` different texts of each language, picked by hash, are used: a fifth of
    them to calibrate, so that about ``refused`` of the texts of a language lie
    halfway to the limit of rejection.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    different = F.count_distinct(F.xxhash64("text"))
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / different).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text").distinct()
    sample = sample.withColumn("part", F.pmod(F.xxhash64(F.reverse("text")), F.lit(5)))
    counts = map_batches(sample.where("part > 0").select("lang", "text"), partial(_ngrams, order), "lang string, gram string, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    models = fit(counts, order)

    broadcast = labelled.sparkSession.sparkContext.broadcast(models)

    def measure(batch: pa.RecordBatch) -> dict:
        costs, characters = text_costs(broadcast.value, batch.column("text").to_pylist())
        return {"lang": batch.column("lang"), "costs": list(costs), "characters": characters}

    checked = map_batches(sample.where("part = 0").select("lang", "text"), measure, "lang string, costs array<double>, characters long")
    return calibrated(models, checked.where("characters > 0").toPandas(), refused)


def calibrated(models: CharacterModels, checked: pd.DataFrame, refused: float) -> LanguageModels:
    """Set each language's typical cost, the limit of rejection and the sharpness of scores from texts kept aside."""
    size = len(models.languages)
    typical, spread = np.full(size, 3.0), np.full(size, 1.0)
    checked = checked[checked["lang"].isin(models.languages)]
    if checked.empty:
        return LanguageModels(models, typical, spread, 10.0, 10.0)
    costs = np.stack(checked["costs"].to_numpy())
    own = checked["lang"].map(models.languages.index).to_numpy()
    cost, length = costs[np.arange(len(own)), own], checked["characters"].to_numpy()
    for k in np.unique(own):
        typical[k] = np.average(cost[own == k], weights=length[own == k])
        spread[k] = max(0.05, np.sqrt(np.mean((cost[own == k] - typical[k]) ** 2 * np.minimum(length[own == k], 100))))
    unusual = surprise(cost, length, typical[own], spread[own])
    limit = 2 * max(4.0, float(np.quantile(unusual, 1 - refused)))
    losses = []
    for sharpness in (1, 3, 10, 30, 100):
        scaled = -costs * sharpness
        scaled -= scaled.max(1, keepdims=True)
        losses.append((float(np.mean(np.log(np.exp(scaled).sum(1)) - scaled[np.arange(len(own)), own])), sharpness))
    return LanguageModels(models, typical, spread, limit, float(min(losses)[1]))


def surprise(cost: np.ndarray, length: np.ndarray, typical: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Deviations above a language's typical cost; short texts may deviate more."""
    return (cost - typical) * np.sqrt(np.minimum(length, 100)) / spread


def identify(docs: DataFrame, models: LanguageModels | None, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected.

    A null text or one without a letter is ``und`` with score 0, and rejected; so is
    every text if there are no models.  Columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    if models is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})
    broadcast = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batch: pa.RecordBatch) -> dict:
        m = broadcast.value
        costs, length = text_costs(m.characters, batch.column(text_column).to_pylist())
        best = costs.argmin(1)
        lowest = costs[np.arange(len(best)), best]
        score = 1 / np.exp(-(costs - lowest[:, None]) * m.sharpness).sum(1)
        has = length > 0
        strange = surprise(lowest, length, m.typical[best], m.spread[best]) > m.limit
        names = np.array(m.characters.languages, object)[best]
        return {c: batch.column(c) for c in batch.schema.names} | {
            "lang_pred": np.where(has, names, UNKNOWN), "score": np.where(has, score, 0.0), "rejected": ~has | strange}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, predict, f"{schema}, lang_pred string, score double, rejected boolean")
