"""Document quality: fixed counting rules, then a classifier trained on labelled documents.

The classifier has two heads over the same features, one for low quality and one for toxic
language.  Features are hashed: which words a text has, and how often each run of four UTF-8
bytes occurs in it, relative to its length.  Both heads are logistic regressions; a line fitted
to the scores of labelled rows that training did not see turns them into probabilities.  Many labelled
documents are fitted in parts, whose log odds are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import text
from fieldbook.llm.collocations import bit_table, passes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document goes when either head gives it at least this probability.
REJECT_AT = 0.5
#: Labelled documents are fitted in parts of about so many.
PART_ROWS = 5000
#: Constant of a head that never rejects, for want of examples.
UNTAUGHT = -50.0
#: Text and features that training works on at a time.
BLOCK_BYTES = 1 << 18
STEP = 1 << 20
BUCKET_BITS = 18
CHARACTERS = 4
#: Weight of the character frequencies against the presence of one word.
CHARACTER_SCALE = 20.0
#: Rows that a feature's log ratio is drawn towards 0 by, and the least ratio worth a weight.
PRIOR = 10.0
TELLING = 0.3
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

_RESULT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("kept", pa.bool_()), ("p_low_quality", pa.float64()), ("p_toxic", pa.float64()),
])
_RESULT_SQL = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,p_low_quality:double,p_toxic:double>"
)


@dataclass
class Classifier:
    """Weights by bucket for words and for characters, and each head's calibration line."""

    words: np.ndarray
    characters: np.ndarray
    slope: np.ndarray
    shift: np.ndarray

    def probabilities(self, block: text.Block) -> np.ndarray:
        """P(low quality) and P(toxic) for each text."""
        scores = np.zeros((len(block), 2))
        rows, buckets = word_features(block)
        for head in range(2):
            scores[:, head] += np.bincount(rows, self.words[head][buckets], len(block))
        buckets, inside, counts = character_features(block)
        for head in range(2):
            weights = np.zeros(len(block.data))
            weights[: len(buckets)] = self.characters[head][buckets] * inside
            sums = np.concatenate([[0.0], np.cumsum(weights)])
            total = sums[block.offsets[1:]] - sums[block.offsets[:-1]]
            scores[:, head] += CHARACTER_SCALE * total / np.maximum(counts, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -50, 50)))


def word_features(block: text.Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of each distinct word, case and punctuation aside."""
    words = block.lowered().words(text.ALPHANUMERIC)
    buckets = (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    keys = np.unique((words.rows << BUCKET_BITS) | buckets)
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


def character_features(block: text.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each run of characters by its start, whether it stays in its text, runs per text."""
    n = max(0, len(block.data) - CHARACTERS + 1)
    wide = block.data.astype(np.uint32)
    value = np.zeros(n, np.uint32)
    for k in range(CHARACTERS):
        value = (value << np.uint32(8)) | wide[k : k + n]
    buckets = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    inside = np.ones(n, bool)
    for k in range(1, CHARACTERS):
        over = block.offsets[1:] - k
        inside[over[(over >= 0) & (over < n)]] = False
    lengths = np.maximum(np.diff(block.offsets) - CHARACTERS + 1, 0)
    return buckets, inside, lengths


def _counts(block: text.Block) -> dict[str, np.ndarray]:
    """The quantities that the fixed rules and the report use, per text."""
    n, words = len(block), block.words()
    bounds = text.row_bounds(words.rows, n)
    begins_character = (block.data & 0xC0) != 0x80
    spread = text.mix(words.rows.astype(np.uint64) + np.uint64(1))
    # Runs of three words found twice or more in the same text.
    triples = text.Runs(words.hashes).windows(3) ^ spread[: max(0, len(spread) - 2)]
    at = np.flatnonzero(text.same_row(words.rows, 3))
    _, inverse, times = np.unique(triples[at], return_inverse=True, return_counts=True)
    repeated = text.covered(at[times[inverse] > 1], 3, len(words.rows))
    sums = np.concatenate([[0], np.cumsum(repeated)])
    # Lines run to a newline or to the end of their text.
    newlines = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.offsets[:-1], newlines + 1]))
    starts = starts[starts < len(block.data)]
    rows = np.searchsorted(block.offsets, starts, side="right") - 1
    ends = np.append(newlines, len(block.data))[np.searchsorted(newlines, starts)]
    ends = np.minimum(ends, block.offsets[rows + 1])
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    keys = text.byte_runs(block.data).hashes(starts, ends) ^ text.mix(rows.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(keys[has_word], return_index=True)
    lines = np.bincount(rows[has_word], minlength=n) - np.bincount(rows[has_word][first], minlength=n)
    return {
        "n_words": np.diff(bounds),
        "word_chars": block.totals(begins_character & text.SPACED[block.data]),
        "n_symbols": block.totals(SYMBOLS[block.data]),
        "n_dup_lines": lines,
        "n_repeat_words": sums[bounds[1:]] - sums[bounds[:-1]],
    }


def judge(classifier: Classifier, column: str = "text") -> Column:
    """A struct of counts, both probabilities and the verdict for each text of a column."""

    @F.arrow_udf(_RESULT_SQL)
    def judged(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text.blocks(texts):
            found = _counts(block)
            failed = (found["n_words"] < MIN_WORDS) | (
                100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
            )
            chance = classifier.probabilities(block)
            kept = ~failed & (chance < REJECT_AT).all(axis=1)
            columns = [*found.values(), failed, kept, chance[:, 0], chance[:, 1]]
            parts.append(pa.StructArray.from_arrays([pa.array(x) for x in columns], fields=list(_RESULT)))
        return pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

    return judged(F.col(column))


def _summed(keys: np.ndarray, values: Callable[[slice], np.ndarray], n: int) -> np.ndarray:
    """The sum of ``values`` per key from 0 to ``n``, asked for by and by, so that few exist at a time."""
    total = np.zeros(n)
    for at in range(0, len(keys), STEP):
        some = slice(at, at + STEP)
        total += np.bincount(keys[some], values(some), n)
    return total


def _training_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, bucket and value of each feature, some texts at a time; buckets of characters follow those of words."""
    at = 0
    for block in text.blocks(texts, BLOCK_BYTES):
        rows, words = word_features(block)
        rows, columns, values = [rows], [words], [np.ones(len(words), np.float32)]
        buckets, inside, _ = character_features(block)
        for i in range(len(block)):
            own = slice(block.offsets[i], min(block.offsets[i + 1], len(buckets)))
            characters, counts = np.unique(buckets[own][inside[own]], return_counts=True)
            rows.append(np.full(len(characters), i))
            columns.append(characters.astype(np.int64) + (1 << BUCKET_BITS))
            values.append((counts / max(1, counts.sum())).astype(np.float32) * np.float32(CHARACTER_SCALE))
        yield (
            (np.concatenate(rows) + at).astype(np.int32), np.concatenate(columns).astype(np.int32),
            np.concatenate(values),
        )
        at += len(block)


def _common_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that three texts or more have; then text, place among these buckets and value of each feature."""
    parts = list(_training_features(texts))
    found = np.zeros(2 << BUCKET_BITS, np.int64)
    for _, columns, _ in parts:
        found += np.bincount(columns, minlength=len(found))
    # What only one or two documents have says nothing about others.
    common = found >= 3
    number = (np.cumsum(common) - 1).astype(np.int32)
    for i, (rows, columns, values) in enumerate(parts):
        keep = common[columns]
        parts[i] = [rows[keep], number[columns[keep]], values[keep]]
    kinds = (np.int32, np.int32, np.float32)
    return np.flatnonzero(common), *(np.concatenate([np.zeros(0, kind), *(x.pop(0) for x in parts)]) for kind in kinds)


def _logistic(rows, columns, values, target, n_columns, penalty=1e-3, steps=60) -> np.ndarray:
    """Weights and, last, the constant of a logistic regression, by full-batch adaptive steps."""
    n = len(target)
    weights, seen, mean = np.zeros(n_columns + 1), np.zeros(n_columns + 1), np.zeros(n_columns + 1)
    balance = np.where(target, 0.5 / max(target.sum(), 1), 0.5 / max((~target).sum(), 1))
    for step in range(1, steps + 1):
        score = _summed(rows, lambda some: weights[columns[some]] * values[some], n) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target) * balance
        slope = np.append(_summed(columns, lambda some: error[rows[some]] * values[some], n_columns), error.sum())
        slope[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        seen = 0.99 * seen + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(seen / (1 - 0.99**step)) + 1e-6)
    return weights


def _log_ratios(columns, values, rows, yes, no, n_columns) -> np.ndarray:
    """How much more a feature weighs in texts of ``yes`` than of ``no``, as a log ratio drawn towards 0 where it is rare."""
    share = yes.sum() / (yes.sum() + no.sum())
    wanted = _summed(columns, lambda some: values[some] * yes[rows[some]], n_columns)
    others = _summed(columns, lambda some: values[some] * no[rows[some]], n_columns)
    return np.log((wanted + PRIOR * share) / yes.sum()) - np.log((others + PRIOR * (1 - share)) / no.sum())


def _calibrated(score: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the line that best turns scores into log odds (Platt's method)."""
    n_yes, n_no = target.sum(), (~target).sum()
    wanted = np.where(target, (n_yes + 1) / (n_yes + 2), 1 / (n_no + 2))

    def loss(line: np.ndarray) -> float:
        logits = line[0] * score + line[1]
        return float(np.logaddexp(0, logits).sum() - wanted @ logits + 1e-3 * line @ line)

    line = np.array([0.0, np.log((n_yes + 1) / (n_no + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(line[0] * score + line[1])))
        w, e = p * (1 - p), p - wanted
        curve = np.array([[w @ score**2, w @ score], [w @ score, w.sum()]]) + 2e-3 * np.eye(2)
        step = np.linalg.solve(curve, np.array([e @ score, e.sum()]) + 2e-3 * line)
        while np.abs(step).max() > 1e-9 and loss(line - step) > loss(line):
            step /= 2
        line = line - step
    return line[0], line[1]


def _fitted(part: pa.Table) -> Classifier:
    """Fit both heads to labelled documents; one without examples of both kinds never rejects."""
    part = part.sort_by("doc_id").combine_chunks()
    size, n = 1 << BUCKET_BITS, part.num_rows
    targets = {name: part[name].to_numpy().astype(bool) for name in ("low_quality", "toxic")}
    used, rows, columns, values = _common_features(part["text"].combine_chunks())
    held = np.random.default_rng(7).random(n) < 0.2
    out = Classifier(np.zeros((2, size), np.float32), np.zeros((2, size), np.float32), np.ones(2), np.full(2, UNTAUGHT))
    for head, name in enumerate(("low_quality", "toxic")):
        target = targets[name]
        if len(set(target[~held])) < 2 or len(set(target[held])) < 2:
            continue
        ratios = _log_ratios(columns, values, rows, target & ~held, ~target & ~held, len(used))
        ratios = np.where(np.abs(ratios) < TELLING, 0, ratios).astype(np.float32)
        # The regression sees each feature scaled by its ratio, so that frequent telling ones lead.
        use = ~held[rows] & (ratios != 0)[columns]
        telling, number = columns[use], (np.cumsum(~held) - 1).astype(np.int32)
        weights = _logistic(number[rows[use]], telling, values[use] * ratios[telling], target[~held], len(used))
        weights[:-1] *= ratios
        score = _summed(rows, lambda some: weights[columns[some]] * values[some], n)
        spread = np.zeros(2 * size, np.float32)
        spread[used] = weights[:-1]
        out.words[head], out.characters[head] = spread[:size], spread[size:]
        out.slope[head], out.shift[head] = _calibrated(score[held], target[held])
    return out


def _log_odds(part: pa.Table) -> pa.Table:
    """The calibrated log odds that one part's documents teach, as (head, place, value), times their number.

    Places are the word buckets, then the character buckets, the constant and the number of documents.  A
    head without examples of both kinds has no rows.
    """
    model = _fitted(part)
    heads, places, values = [], [], []
    for head in np.flatnonzero(model.shift != UNTAUGHT):
        weights = np.concatenate([model.words[head], model.characters[head]]) * model.slope[head]
        line = np.append(weights, [model.shift[head], 1.0]) * part.num_rows
        at = np.flatnonzero(line)
        heads.append(np.full(len(at), head))
        places.append(at)
        values.append(line[at])
    joined = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays]).astype(kind)
    return pa.table({"head": joined(heads, np.int32), "place": joined(places, np.int32), "value": joined(values, np.float64)})


def _maybe_labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Leave out most documents without a label: all whose doc_id meets no set bit of a table of fixed size."""
    mark = F.xxhash64("doc_id")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(known.select(mark.alias("fingerprint"))))

    @F.arrow_udf("boolean")
    def marked(marks: pa.Array) -> pa.Array:
        return pa.array(passes(table.value, marks.to_numpy().view(np.uint64)))

    return docs.filter(marked(mark))


def train(docs: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> Classifier:
    """Fit the classifier on all labelled documents.

    ``labels`` has doc_id, quality (0 is low) and toxic (1 is toxic); rows with a null in any of
    them are left out.  With no labelled row of one kind, that head never rejects.  The documents are
    dealt by a hash to parts of about ``part_rows``; each part is fitted by itself, and the classifier's
    log odds are the mean of theirs.  Texts are shuffled once, and hardly any without a label.  Only the
    summed weights come to the driver.
    """
    known = labels.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "quality", "toxic").dropna()
    parts = max(1, math.ceil(known.count() / part_rows))
    chosen = known.select("doc_id", (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part")

    def fit(texts: pa.Table, labels: pa.Table) -> pa.Table:
        return _log_odds(texts.join(labels, "doc_id", join_type="inner", use_threads=False))

    sums = (
        _maybe_labelled(docs.select("doc_id", "text"), known).groupBy(part).cogroup(chosen.groupBy(part))
        .applyInArrow(fit, "head int, place int, value double")
        .groupBy("head", "place").agg(F.sum("value").alias("value")).toArrow()
    )
    size = 1 << BUCKET_BITS
    lines = np.zeros((2, 2 * size + 2))
    lines[sums["head"].to_numpy(), sums["place"].to_numpy()] = sums["value"].to_numpy()
    taught = lines[:, -1] > 0
    lines /= np.where(taught, lines[:, -1], 1)[:, None]
    return Classifier(lines[:, :size], lines[:, size:-2], np.ones(2), np.where(taught, lines[:, -2], UNTAUGHT))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, probabilities and verdict per document (``doc_id``).

    An empty text has no words and fails.  Equal texts get equal rows.
    """
    verdict = judge(train(docs, labels))
    return docs.select("doc_id", verdict.alias("judged")).select("doc_id", "judged.*")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.filter(judge(train(docs, labels))["kept"])
