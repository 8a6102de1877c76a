"""Score toxicity by how much better a toxic dictionary compresses a text."""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About how many labelled texts of each kind are used; an even choice by a hash of the text.
# One half trains the dictionaries, the other calibrates the score.
TOXIC_TEXTS, ORDINARY_TEXTS = 2_000, 4_000
# Bytes of a window and of the part that the next one repeats.
WINDOW, OVERLAP = 128, 16
ORDINARY_BYTES = 12_000
# Shortest and longest string in the toxic dictionary.
SHORTEST, LONGEST = 5, 10
# Strings that each toxic text is to find in the toxic dictionary, if it has as many.
COVER = 5

_BLANKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of a logistic score; without labels, no dictionaries."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _plain(text: str | None) -> bytes:
    """Lower case, with one blank for each run of ASCII punctuation and white space."""
    return b" " + b" ".join((text or "").lower().encode().translate(_BLANKS).split()) + b" "


def _text_frequencies(texts: Iterable[bytes]) -> Counter[bytes]:
    counts: Counter[bytes] = Counter()
    for text in texts:
        counts.update(set(_WORD.findall(text)))
    return counts


def _holders(strings: set[str], texts: list[bytes]) -> dict[str, set[int]]:
    """The texts that hold each string."""
    search = ahocorasick.Automaton()
    for string in strings:
        search.add_word(string, string)
    search.make_automaton()
    found: dict[str, set[int]] = defaultdict(set)
    for k, text in enumerate(texts):
        for string in {s for _, s in search.iter(text.decode())}:
            found[string].add(k)
    return found


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """A dictionary of ordinary text and the strings that set toxic text apart.

    The ordinary dictionary holds the commonest words, the commonest last, where they are
    cheapest to refer to. The toxic one holds strings of words that are commoner in toxic
    texts and hardly occur in ordinary ones, chosen so that few of them cover all toxic
    texts ``COVER`` times. The trainer of the compression library is not used: it keeps what is
    frequent in toxic texts, which is mostly ordinary language.
    """
    in_toxic, in_ordinary = _text_frequencies(toxic), _text_frequencies(ordinary)
    share, ordinary_share = 1 / len(toxic), 1 / len(ordinary)
    telling = {
        w for w, n in in_toxic.items() if n >= 3 and len(w) >= 4 and n * share > 4 * (in_ordinary[w] + 1) * ordinary_share
    }
    strings = set()
    for word in telling:
        padded = f" {word.decode()} "
        strings |= {padded[k : k + n] for n in range(SHORTEST, LONGEST + 1) for k in range(len(padded) + 1 - n)}
    chosen: list[str] = []
    if strings:
        held, ordinary_held = _holders(strings, toxic), _holders(strings, ordinary)
        least = max(3, len(toxic) // 100)
        pool = {
            s: texts
            for s, texts in held.items()
            if len(texts) >= least and len(ordinary_held.get(s, ())) * ordinary_share < 0.003 * len(texts) * share
        }
        covered = np.zeros(len(toxic), int)
        while pool:
            gains = {s: int((covered[list(texts)] < COVER).sum()) for s, texts in pool.items()}
            best = max(pool, key=lambda s: (gains[s] - 5 * len(ordinary_held.get(s, ())), len(s), s))
            if gains[best] < least:
                break
            chosen.append(best)
            covered[list(pool.pop(best))] += 1
            pool = {s: texts for s, texts in pool.items() if s not in best and best not in s}
    words, size = [], 0
    for word, _ in sorted(in_ordinary.items(), key=lambda item: (-item[1], item[0])):
        if len(word) >= 2 and word not in telling:
            size += len(word) + 1
            if size > ORDINARY_BYTES:
                break
            words.append(word)
    return b" " + b" ".join(reversed(words)) + b" ", "\n".join(chosen).encode()


@functools.lru_cache(maxsize=2)
def _compressors(ordinary: bytes, toxic: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=SHORTEST,
        window_log=15,
        hash_log=14,
        chain_log=14,
        search_log=4,
        target_length=1,
        write_content_size=0,
        write_checksum=0,
        write_dict_id=0,
    )
    # The toxic side knows ordinary text as well, so that only toxic strings differ.
    both = [
        zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        for content in (ordinary, toxic + ordinary)
    ]
    for dictionary in both:
        dictionary.precompute_compress(compression_params=settings)
    first, second = (zstandard.ZstdCompressor(compression_params=settings, dict_data=d) for d in both)
    return first, second


def compression_gains(text: str | None, ordinary: bytes, toxic: bytes) -> tuple[float, float, float]:
    """What the toxic dictionary saves over all windows of a text and at best in one; its length."""
    data = _plain(text)
    with_ordinary, with_toxic = _compressors(ordinary, toxic)
    total = most = 0
    for start in range(0, max(1, len(data) - OVERLAP), WINDOW - OVERLAP):
        window = data[start : start + WINDOW]
        saved = len(with_ordinary.compress(window)) - len(with_toxic.compress(window))
        if saved > 0:
            total += saved
            most = max(most, saved)
    return np.log1p(total), float(min(most, 12)), np.log1p(len(data) / WINDOW)


def _fitted(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton steps with a slight pull to zero."""
    table = np.column_stack((np.ones(len(features)), features))
    weights = np.zeros(table.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        pull = np.diag([1e-6, *[1e-2] * features.shape[1]])
        slope = table.T @ (labels - chance) - pull @ weights
        weights = weights + np.linalg.solve((table.T * (chance * (1 - chance))) @ table + pull, slope)
    return tuple(float(w) for w in weights)


def train(
    labelled: DataFrame, toxic_texts: int = TOXIC_TEXTS, ordinary_texts: int = ORDINARY_TEXTS
) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (1 or 0); rows with another label do not count.

    The driver holds only a sample of about ``toxic_texts`` and ``ordinary_texts`` distinct
    texts. Repeated rows count once in it. Without texts of both kinds, or if nothing sets them apart, every text gets the same score: the share of
    toxic ones.
    """
    known = labelled.where("toxic IN (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    sizes = {row["toxic"]: row["n"] for row in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    wanted = F.when(F.col("toxic") == 1, toxic_texts / sizes.get(1, 1)).otherwise(ordinary_texts / sizes.get(0, 1))
    sample = sorted((row["text"], row["toxic"]) for row in known.where(chance < wanted).distinct().collect())
    base_rate = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    constant = ToxicityModel(b"", b"", (float(np.log(base_rate / (1 - base_rate))), 0.0, 0.0, 0.0))
    # Texts in order are alike at the start, so neighbours go to different halves.
    learning, judging = sample[::2], sample[1::2]
    toxic, ordinary = ([_plain(t) for t, y in learning if y == label] for label in (1, 0))
    if not toxic or not ordinary or len({y for _, y in judging}) < 2:
        return constant
    common, telling = train_dictionaries(toxic, ordinary)
    # A reference to fewer bytes costs as much as the bytes themselves.
    if len(telling) < 8:
        return constant
    features = np.array([compression_gains(t, common, telling) for t, _ in judging])
    return ToxicityModel(common, telling, _fitted(features, np.array([y for _, y in judging], float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row, replacing such a column.

    Every window of the whole text is compressed with both dictionaries. Null and empty texts
    save nothing and get the low score of such texts.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.array(model.weights)
        values = texts.to_pylist()
        if not model.toxic:
            rows = np.zeros((len(values), 3))
        else:
            rows = np.array([compression_gains(t, model.ordinary, model.toxic) for t in values]).reshape(-1, 3)
        return pa.array(1 / (1 + np.exp(-np.clip(weights[0] + rows @ weights[1:], -30, 30))))

    return documents.withColumn("toxicity", score("text"))
