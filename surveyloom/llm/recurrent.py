"""Log-likelihood of whole documents under a gated recurrent language model, next to a unigram baseline.

Frequent words have outputs of their own, in classes of equal size; the probability of a word is that of its class times
that within the class.  All other words share one last class and divide its probability by their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyloom.llm.repeats import batches_of
from surveyloom.llm.tokens import Words, landed
from surveyloom.sources.tables import read_table

CLASSES, PER_CLASS = 32, 32
FREQUENT = CLASSES * PER_CLASS
HIDDEN = 32
# Words whose counts every task holds; rarer words meet their counts in a join.
HELD_WORDS = 200_000
# Training text is dealt into lessons of about this many words.  Each round teaches its share of them, all from the same
# weights, and averages what they give; with fewer lessons than LEAST_ROUNDS, lessons are taught again.
LESSON, LEAST_ROUNDS, MOST_ROUNDS = 1_000_000, 3, 8
# Most tasks that lessons are dealt to.
LESSON_TASKS = 10_000
# A lesson is read in parallel streams, but in no more than leave it this many steps of learning.
LEAST_TURNS = 200
STREAMS, STEPS = 128, 32
RATE = 0.01
# Documents scored together, and tokens whose outputs are worked out at once.
TOGETHER, SCORED = 512, 8_192
END = -1
COUNT_WORDS = 4_000_000
Parameters = dict[str, np.ndarray]


def new_parameters(counts: np.ndarray, other: float) -> Parameters:
    """Random weights; output biases start at the words' shares, so that training starts at the unigram level.

    `counts` are those of the frequent words in order, `other` is the count of the rest.
    """
    rng = np.random.default_rng(11)
    within = np.log(np.maximum(counts, 0.1)).reshape(CLASSES, PER_CLASS)
    mass = np.append(np.maximum(counts, 0.1).reshape(CLASSES, PER_CLASS).sum(axis=1), max(other, 0.1))
    small = lambda *shape: rng.normal(0, 0.1, shape)
    return {k: v.astype(np.float32) for k, v in {
        "input": small(FREQUENT + 1, 3 * HIDDEN), "state": small(HIDDEN, 3 * HIDDEN), "bias": np.zeros(3 * HIDDEN),
        "class": small(HIDDEN, CLASSES + 1) * 0.1, "class_bias": np.log(mass / mass.sum()),
        "word": small(CLASSES, HIDDEN, PER_CLASS) * 0.1, "word_bias": within - within.max(axis=1, keepdims=True),
    }.items()}


def cell_arrays(*shape: int) -> tuple[np.ndarray, ...]:
    """Room for what `step` works out: both gates, the recurrent part, the candidate and the new state."""
    *before, n = shape
    return tuple(np.empty((*before, k * HIDDEN, n), np.float32) for k in (2, 3, 1, 1))


def step(p: Parameters, x: np.ndarray, h: np.ndarray, room: tuple[np.ndarray, ...]) -> np.ndarray:
    """New state of the gated cell after one step; `room` is filled, its last array with that state.

    As in all arrays of states and outputs here, a column belongs to one text, so that NumPy works along long rows.
    """
    gates, v, c, new = room
    np.matmul(p["state"].T, h, out=v)
    np.add(x[:2 * HIDDEN], v[:2 * HIDDEN], out=gates)
    # The logistic function, by way of tanh, which takes fewer passes.
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    np.multiply(gates[HIDDEN:], v[2 * HIDDEN:], out=c)
    c += x[2 * HIDDEN:]
    np.tanh(c, out=c)
    np.subtract(h, c, out=new)
    new *= gates[:HIDDEN]
    new += c
    return new


def chosen(x: np.ndarray, row: np.ndarray, slope: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-softmax of each column at its chosen row, and the slopes of its negative. Overwrites `x`."""
    at = np.arange(x.shape[1])
    x -= x.max(axis=0)
    score = x[row, at]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    score -= np.log(total)
    if not slope:
        return score, None
    x /= total
    x[row, at] -= 1
    return score, x


def outputs(p: Parameters, h: np.ndarray, token: np.ndarray, grad: Parameters | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each token after its state, and the gradient of their negative sum by state."""
    order = np.argsort(token.astype(np.int16), kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    token = token[order]
    # A last row of ones takes the biases along in every product.
    h = np.concatenate([np.take(h, order, axis=1), np.ones((1, len(order)), np.float32)])
    by_class = np.concatenate([p["class"], p["class_bias"][None]])
    by_word = np.concatenate([p["word"], p["word_bias"][:, None]], axis=1)
    group, row = np.divmod(token, PER_CLASS)
    score, off = chosen(by_class.T @ h, group, grad is not None)
    edges = np.searchsorted(group, np.arange(CLASSES + 1))
    spans = [(k, slice(edges[k], edges[k + 1])) for k in range(CLASSES) if edges[k] < edges[k + 1]]
    within = np.empty((PER_CLASS, edges[-1]), np.float32)
    for k, at in spans:
        np.matmul(by_word[k].T, h[:, at], out=within[:, at])
    inner, within_off = chosen(within, row[:edges[-1]], grad is not None)
    score[:edges[-1]] += inner
    if grad is None:
        return score[place], None
    found = h @ off.T
    grad["class"] += found[:-1]
    grad["class_bias"] += found[-1]
    slope = p["class"] @ off
    found, part = np.zeros_like(by_word), np.empty((HIDDEN, edges[-1]), np.float32)
    for k, at in spans:
        np.matmul(h[:, at], within_off[:, at].T, out=found[k])
        np.matmul(p["word"][k], within_off[:, at], out=part[:, at])
    grad["word"] += found[:, :-1]
    grad["word_bias"] += found[:, -1]
    slope[:, :edges[-1]] += part
    return score[place], np.take(slope, place, axis=1)


def flat_columns(steps: np.ndarray) -> np.ndarray:
    """The columns of all steps next to each other."""
    return steps.transpose(1, 0, 2).reshape(steps.shape[1], -1)


def summed(columns: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Sum of the columns of each token.  Tokens of a class are told apart by a product with zeros and ones."""
    order = np.argsort(token.astype(np.int16), kind="stable")
    columns, (group, place) = np.take(columns, order, axis=1), np.divmod(token[order], PER_CLASS)
    mark = np.zeros((len(order), PER_CLASS), np.float32)
    mark[np.arange(len(order)), place] = 1
    edges = np.searchsorted(group, np.arange(CLASSES + 2))
    total = np.zeros((len(columns), FREQUENT + 1), np.float32)
    for k in np.flatnonzero(np.diff(edges)).tolist():
        at, to = slice(edges[k], edges[k + 1]), slice(k * PER_CLASS, min((k + 1) * PER_CLASS, FREQUENT + 1))
        np.matmul(columns[:, at], mark[at, :to.stop - to.start], out=total[:, to])
    return total


def train(p: Parameters, tokens: np.ndarray, passes: int = 1) -> Parameters:
    """Truncated backpropagation over parallel streams of text.

    The state is carried from one window of STEPS tokens to the next and cleared after the end of a document;
    gradients stop at the window's start.  The last stream is filled up with document ends, so that no token is left out.
    Only what depends on the step before is worked out step by step; the rest is done for a whole window at once.
    """
    p = {k: v.copy() for k, v in p.items()} | {"input": p["input"].T.copy()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    end = FREQUENT - 1
    streams = max(1, min(STREAMS, len(tokens) // (STEPS * LEAST_TURNS)))
    width = -(-len(tokens) // streams) if len(tokens) else 0
    stream = np.full(streams * width, end, tokens.dtype)
    stream[:len(tokens)] = tokens
    # The first token of every stream is predicted too, as if a document had just ended.
    stream = np.concatenate([np.full((1, streams), end, tokens.dtype), stream.reshape(streams, width).T])
    turn = 0
    for _ in range(passes):
        h = np.zeros((HIDDEN, streams), np.float32)
        for at in range(0, width, STEPS):
            x, y = stream[at:min(at + STEPS, width)], stream[at + 1:at + STEPS + 1]
            flat, n = x.ravel(), len(x)
            seen = (x != end).astype(np.float32)
            inputs = p["input"] + p["bias"][:, None]
            old, room = np.empty((n, HIDDEN, streams), np.float32), cell_arrays(n, streams)
            for i in range(n):
                np.multiply(h, seen[i], out=old[i])
                h = step(p, np.take(inputs, x[i], axis=1), old[i], tuple(a[i] for a in room))
            gates, v, c, states = room
            z, r, u = gates[:, :HIDDEN], gates[:, HIDDEN:], v[:, 2 * HIDDEN:]
            grad = {k: np.zeros_like(v) for k, v in p.items()}
            _, back = outputs(p, flat_columns(states), y.ravel(), grad)
            d = np.ascontiguousarray(back.reshape(HIDDEN, n, streams).transpose(1, 0, 2))
            # Derivatives of both gates and the candidate by the state they lead to.
            by_c = (1 - z) * (1 - c * c)
            by_h = np.empty((n, 3, HIDDEN, streams), np.float32)
            np.multiply(old - c, z * (1 - z), out=by_h[:, 0])
            np.multiply(by_c, r, out=by_h[:, 2])
            np.multiply(by_h[:, 2], u * (1 - r), out=by_h[:, 1])
            du = np.empty((n, 3 * HIDDEN, streams), np.float32)
            later = np.zeros_like(h)
            for i in range(n - 1, -1, -1):
                d[i] += later
                np.multiply(d[i], by_h[i], out=du[i].reshape(3, HIDDEN, streams))
                later = p["state"] @ du[i]
                later += d[i] * z[i]
                later *= seen[i]
            slopes = flat_columns(du)
            grad["state"] = flat_columns(old) @ slopes.T
            np.multiply(d.transpose(1, 0, 2), by_c.transpose(1, 0, 2), out=slopes.reshape(-1, n, streams)[2 * HIDDEN:])
            grad["input"] = summed(slopes, flat)
            grad["bias"] = grad["input"].sum(axis=1)
            turn += 1
            spread = (1 - 0.99**turn)**0.5
            for k, g in grad.items():
                g /= x.size
                np.clip(g, -1, 1, out=g)
                mean[k] *= 0.9
                mean[k] += 0.1 * g
                g *= g
                g *= 0.01
                square[k] *= 0.99
                square[k] += g
                np.sqrt(square[k], out=g)
                g += 1e-6 * spread
                np.divide(mean[k], g, out=g)
                g *= RATE * spread / (1 - 0.9**turn)
                p[k] -= g
    return p | {"input": p["input"].T.copy()}


def log_likelihoods(p: Parameters, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log-probability of whole documents, whose tokens (ends included) lie between the n + 1 offsets.

    Documents of like length take each step together, as many as leave their states in the processor's cache; states last
    from the first token to the end.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    result = np.zeros(len(order))
    for at in range(0, len(order), TOGETHER):
        some = order[at:at + TOGETHER]
        result[some] = together(p, tokens, first[:-1][some], length[some])
    return result


def together(p: Parameters, tokens: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """`log_likelihoods` of documents in the order of their lengths, longest first."""
    total = np.zeros(len(length))
    h = np.zeros((HIDDEN, len(length)), np.float32)
    before = np.full(len(length), FREQUENT - 1)
    inputs = np.ascontiguousarray((p["input"] + p["bias"]).T)
    # How many documents are longer than t tokens.
    lasting = len(length) - np.searchsorted(length[::-1], np.arange(int(length[0])), side="right")
    states, wanted, whose, held = [], [], [], 0
    for t, n in enumerate(lasting.tolist()):
        h = step(p, np.take(inputs, before[:n], axis=1), h[:, :n], cell_arrays(n))
        before = tokens[start[:n] + t]
        states.append(h)
        wanted.append(before)
        whose.append(n)
        held += n
        if held >= SCORED or t == length[0] - 1:
            score, _ = outputs(p, np.concatenate(states, axis=1), np.concatenate(wanted))
            total[:whose[0]] += np.bincount(np.concatenate([np.arange(k) for k in whose]), score, minlength=whose[0])
            states, wanted, whose, held = [], [], [], 0
    return total


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, c): how often each word fingerprint, and the end of a document, stands in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            word, c = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(c)], ["word", "c"])

        held: list[np.ndarray] = []
        for whole in batches:
            for batch in batches_of(whole, 0):
                held += [Words(batch.column(0), lower=True).hash.view(np.int64), np.full(batch.num_rows, END, np.int64)]
                if sum(map(len, held)) > COUNT_WORDS:
                    yield flush()
                    held = []
        if held:
            yield flush()

    return docs.select("text").mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


class Lexicon:
    """The most frequent words: their fingerprints in order, counts, and output numbers of the network."""

    def __init__(self, rows: list[tuple[int, int]]):
        ranked = [w for w, _ in rows if w != END][:FREQUENT - 1]
        order = np.argsort([w for w, _ in rows], kind="stable") if rows else np.zeros(0, np.int64)
        self.word = np.array([w for w, _ in rows], np.int64)[order]
        self.count = np.array([c for _, c in rows], np.int64)[order]
        self.output = np.full(len(self.word), FREQUENT, np.int32)
        self.output[np.searchsorted(self.word, ranked)] = np.arange(len(ranked))
        self.output[self.word == END] = FREQUENT - 1
        self.frequent_counts = np.zeros(FREQUENT)
        chosen = self.output < FREQUENT
        self.frequent_counts[self.output[chosen]] = self.count[chosen]

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the lexicon, and whether it is there."""
        if not len(self.word):
            return np.zeros(len(word), np.int64), np.zeros(len(word), bool)
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return at, self.word[at] == word

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Output numbers with an end after each text, their offsets, and the words' places and whether they are held."""
        at, held = self.find(words.hash.view(np.int64))
        output = np.where(held, self.output[at] if len(self.word) else 0, FREQUENT).astype(np.int32)
        return np.insert(output, words.first[1:], FREQUENT - 1), words.first + np.arange(len(words.first)), at, held


def lessons(spark: SparkSession, docs: DataFrame, lexicon: Lexicon, n: int) -> DataFrame:
    """All texts as output numbers, dealt into rows of whole documents; `n` is the count of their words and ends.

    The number of rows grows with `n`.  Documents stand in the order of their keys.
    """
    parts = max(1, -(-n // LESSON))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, 0):
                tokens, first, *_ = lexicon.tokens(Words(batch.column(0), lower=True))
                buffers = [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(tokens.astype(np.int16))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), batch.column(2), pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)],
                    ["lesson", "key", "tokens"])

    def bind(table: pa.Table) -> pa.Table:
        return pa.table({"lesson": table.column("lesson")[:1], "tokens": pa.array([b"".join(table.sort_by("key").column("tokens").to_pylist())], pa.binary())})

    coded = docs.select("text", F.pmod("key", F.lit(parts)).alias("lesson"), "key").mapInArrow(
        encode, "lesson long, key long, tokens binary")
    dealt = coded.repartition(min(parts, LESSON_TASKS), "lesson").groupBy("lesson")
    return landed(spark, dealt.applyInArrow(bind, "lesson long, tokens binary"), "language-model-lessons")


def averaged(parts: DataFrame, groups: int) -> DataFrame:
    """Sums of weights and of the words behind them, by name; `groups` rows of each name are left to add up."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer()) for v in table.column("value"))
        return pa.table({"name": table.column("name")[:1], "value": pa.array([total.tobytes()], pa.binary()), "size": [sum(table.column("size").to_pylist())]})

    group = F.pmod(F.xxhash64("value"), F.lit(groups))
    return parts.groupBy("name", group.alias("group")).applyInArrow(add, "name string, value binary, size long")


def fit(spark: SparkSession, docs: DataFrame, lexicon: Lexicon, other: float, n: int) -> Parameters:
    """Train on every document, in rounds that each start from the average of the one before."""
    p = new_parameters(lexicon.frequent_counts, other)
    taught = lessons(spark, docs, lexicon, n)
    shares = max(1, min(MOST_ROUNDS, -(-n // LESSON)))
    for turn in range(max(LEAST_ROUNDS, shares) if n else 0):
        start = p
        share = taught.where(F.col("lesson") % shares == turn % shares).select("tokens")

        def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, size = {k: np.zeros(v.shape) for k, v in start.items()}, 0
            for batch in batches:
                for lesson in batch.column(0):
                    tokens = np.frombuffer(lesson.as_buffer(), np.int16).astype(np.int32)
                    for k, v in train(start, tokens).items():
                        total[k] += len(tokens) * v
                    size += len(tokens)
            if size:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(total)), pa.array([v.tobytes() for v in total.values()], pa.binary()), pa.array([size] * len(total))],
                    ["name", "value", "size"])

        # The square root of the number of lessons goes through each task that adds them up, and as many through the driver.
        parts = averaged(share.mapInArrow(teach, "name string, value binary, size long"), 1 + int((n / LESSON)**0.5))
        parts = landed(spark, parts, "language-model-weights")
        total, size = {k: np.zeros(v.shape) for k, v in p.items()}, dict.fromkeys(p, 0)
        for name, value, weight in parts.toLocalIterator():
            total[name] += np.frombuffer(value).reshape(total[name].shape)
            size[name] += weight
        p = {k: (total[k] / size[k]).astype(np.float32) if size[k] else v for k, v in p.items()}
    return p


def score(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Model and baseline log10-likelihood of every whole document.

    Documents whose id's CRC-32 is divisible by 10 are held out of training.  Returns doc_id, held_out,
    n_tokens (words and one end), n_known (seen in training), train_tokens, base_score and score.
    A-Z and a-z are alike.  A NULL text is an empty one.  Repeated rows are scored each.  Without any training
    document, all words are unknown.

    Word counts and the network's weights both come from all training documents.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"), F.xxhash64("doc_id", "text").alias("key"))
    training = docs.where("NOT held_out")
    counts = landed(spark, word_counts(training), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    lexicon = Lexicon([tuple(r) for r in counts.orderBy(F.desc("c"), "word").limit(HELD_WORDS).collect()])
    frequent = lexicon.frequent_counts
    other, kinds = n - frequent.sum(), v - np.count_nonzero(frequent)
    # Smoothed totals: of all words, and of those that share the network's last class.
    total, rest_total = n + 0.1 * (v + 1), other + 0.1 * (kinds + 1)
    p = fit(spark, training, lexicon, other, n)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.log10((lexicon.count + 0.1) / total)
        rest = np.where(lexicon.output == FREQUENT, np.log10((lexicon.count + 0.1) / rest_total), 0.0)
        end = np.log10((frequent[-1] + 0.1) / total)
        for whole in batches:
            tokens, lengths, sums, rare, rare_counts = [], [], [], [], []
            for batch in batches_of(whole, 1):
                words = Words(batch.column(1), lower=True)
                flat, first, at, held = lexicon.tokens(words)
                doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
                rare.append(words.hash.view(np.int64)[~held])
                rare_counts.append(np.bincount(doc[~held], minlength=batch.num_rows))
                doc = doc[held]
                tokens.append(flat)
                lengths.append(np.diff(first))
                sums.append(np.stack([np.bincount(doc, w, minlength=batch.num_rows) for w in (
                    np.ones(len(doc)), base[at[held]], rest[at[held]])]))
            length = np.concatenate(lengths)
            known, base_score, rest_score = np.concatenate(sums, axis=1)
            model = log_likelihoods(p, np.concatenate(tokens), np.append(0, np.cumsum(length))) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [whole.column(0), whole.column(2), whole.column(3), pa.array(length, pa.int64()),
                 pa.array((known + (frequent[-1] > 0)).astype(np.int64)), pa.array(base_score + end), pa.array(model + rest_score),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.concatenate(rare_counts))), pa.int32()), pa.array(np.concatenate(rare)))],
                ["doc_id", "held_out", "key", "n_tokens", "known", "base", "model", "rare"])

    # Landed, so that the texts are read and scored once for both the scores and the rarer words.
    scored = landed(spark, docs.select("doc_id", "text", "held_out", "key").mapInArrow(
        read, "doc_id long, held_out boolean, key long, n_tokens long, known long, base double, model double, rare array<long>"), "document-scores")
    spelled = scored.select(F.col("key").alias("rare_key"), F.explode("rare").alias("word"))
    copies = scored.groupBy("key").count().where("count > 1").select(F.col("key").alias("copied"), F.col("count").alias("copies"))
    c = F.coalesce("c", F.lit(0)) + 0.1
    found = spelled.join(counts, "word", "left").groupBy("rare_key").agg(
        F.count("c").alias("rare_known"), F.sum(F.log10(c / total)).alias("rare_base"), F.sum(F.log10(c / rest_total)).alias("rare_model"))
    # Rows with the same id and text were summed together.
    extra = found.join(copies, F.col("rare_key") == F.col("copied"), "left").select(
        "rare_key", *[(F.col(x) / F.coalesce("copies", F.lit(1))).alias(x) for x in ("rare_known", "rare_base", "rare_model")])
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0.0))
    return scored.join(extra, F.col("key") == F.col("rare_key"), "left").select(
        "doc_id", "held_out", "n_tokens", plus("known", "rare_known").cast("long").alias("n_known"),
        F.lit(int(n)).cast("long").alias("train_tokens"), plus("base", "rare_base").alias("base_score"),
        plus("model", "rare_model").alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of the corpus, and under word counts alone."""
    return score(spark, read_table(spark, folder, "documents"))
