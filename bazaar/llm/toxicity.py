"""Toxicity scoring with a weighted finite-state grammar over clauses.

Words are first turned into a few symbols: insult, threat, target, negation and
speech verb. Small transducers then rewrite a clause's symbols from left to
right: one turns what follows a negation into a denied match, one turns what
follows a speech verb into a quoted match, one marks attacks aimed at somebody.
Their composition is a single transducer that reads each clause once. A text is
scored by its matched clauses: the summed weights per kind of match, weighed by
a logistic regression, so an insult inside "nobody is …" or "they said …" counts
for as much as the labels say it does.

Insult stems and their weights are learned from labelled texts, next to a short
list of known insults; stems also match inflected and compounded words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from bazaar.llm.logistic import fit_logistic, logistic
from bazaar.llm.sampling import training_texts
from bazaar.llm.words import Words, batches, mixed, scored, word_hash, words

# Insults, threats, targets, negations and speech verbs in English, German, French and Spanish.
INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
           "dumm", "trottel", "abschaum", "débile", "connard", "crétin", "idiota", "imbécil", "estúpido", "basura")
THREATS = ("kill", "hurt", "destroy", "beat", "töten", "umbringen", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "he", "she", "they", "du", "dich", "ihr", "tu", "toi", "vous", "tú", "usted", "ustedes")
NEGATIONS = ("not", "no", "never", "nobody", "nicht", "kein", "nie", "pas", "jamais", "nunca", "jamás")
SPEECH = ("said", "says", "wrote", "claimed", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

INSULT, THREAT, TARGET, NEGATION, SPEAKS = "insult", "threat", "target", "negation", "speaks"
SYMBOLS = (INSULT, THREAT, TARGET, NEGATION, SPEAKS)
ATTACKS = (INSULT, THREAT)
#: What the composed grammar can say about an attack, in the order of the features.
KINDS = tuple("".join(k) for k in product(("", "aimed "), ("", "quoted "), ("", "denied "), ATTACKS))

#: (state, symbol) -> (next state, rewritten symbol); a pair that is not listed keeps the state and the symbol.
Transducer = dict[tuple[str, str], tuple[str, str]]


def marks(trigger: str, mark: str, symbols: tuple[str, ...]) -> Transducer:
    """After ``trigger`` has been read in a clause, every attack among ``symbols`` is marked."""
    rules: Transducer = {("", trigger): (mark, trigger)}
    return rules | {(mark, s): (mark, f"{mark} {s}") for s in symbols if s.endswith(ATTACKS)}


def compose(first: Transducer, second: Transducer, symbols: tuple[str, ...]) -> Transducer:
    """The transducer that rewrites with ``first`` and then with ``second``; states are pairs of theirs."""
    rules: Transducer = {}
    open_states, seen = [("", "")], {("", "")}
    name = lambda pair: "|".join(pair) if any(pair) else ""
    while open_states:
        a, b = open_states.pop()
        for symbol in symbols:
            next_a, middle = first.get((a, symbol), (a, symbol))
            next_b, out = second.get((b, middle), (b, middle))
            rules[name((a, b)), symbol] = name((next_a, next_b)), out
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                open_states.append((next_a, next_b))
    return rules


def grammar() -> Transducer:
    """Negation, then reported speech, then target."""
    denied = marks(NEGATION, "denied", SYMBOLS)
    after = SYMBOLS + tuple(f"denied {a}" for a in ATTACKS)
    spoken = compose(denied, marks(SPEAKS, "quoted", after), SYMBOLS)
    after += tuple(f"quoted {a}" for a in after if a.endswith(ATTACKS))
    return compose(spoken, marks(TARGET, "aimed", after), SYMBOLS)


#: Stem lengths looked up, besides the whole word.
STEMS = (4, 5, 6)
_FILTER_BITS = 20


@dataclass
class ToxicityModel:
    """``stems`` (sorted hashes) with their ``weights`` and ``symbols``; ``coefficients`` weigh the matched clauses."""

    stems: np.ndarray
    weights: np.ndarray
    symbols: np.ndarray
    coefficients: np.ndarray

    def __post_init__(self) -> None:
        self.rules = grammar()
        self.possible = np.zeros(1 << _FILTER_BITS, bool)
        self.possible[self.stems & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def _symbols(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's symbol (-1: none) and weight: its heaviest stem's."""
        symbol, weight = np.full(len(w.hashes), -1), np.zeros(len(w.hashes))
        for hashes in (w.hashes, *(_stem_hashes(w, n) for n in STEMS)):
            at = np.flatnonzero(self.possible[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
            found = np.minimum(np.searchsorted(self.stems, hashes[at]), len(self.stems) - 1)
            hit = (self.stems[found] == hashes[at]) & (self.weights[found] > weight[at])
            symbol[at[hit]], weight[at[hit]] = self.symbols[found[hit]], self.weights[found[hit]]
        return symbol, weight

    def matches(self, texts: list) -> np.ndarray:
        """Per text the logarithms of its matches' weights by kind, and of the attacks' share of its words."""
        w = words(texts)
        symbol, weight = self._symbols(w)
        text = w.texts()
        clause = np.cumsum(np.isin(w.codes, np.frombuffer(".!?;:\n".encode("utf-32-le"), np.uint32)))[w.starts]
        attacked = np.unique(clause[(symbol == 0) | (symbol == 1)])
        sums = np.zeros((len(texts), len(KINDS) + 1))
        last, state = -1, ""
        for i in np.flatnonzero((symbol >= 0) & np.isin(clause, attacked)):
            if clause[i] != last:
                last, state = clause[i], ""
            state, out = self.rules[state, SYMBOLS[symbol[i]]]
            if out in KINDS:
                sums[text[i], KINDS.index(out)] += weight[i]
                sums[text[i], -1] += 100 * weight[i] / (w.bounds[text[i] + 1] - w.bounds[text[i]])
        return np.log1p(sums)

    def score(self, texts: list) -> pd.DataFrame:
        return pd.DataFrame({"score": logistic(self.matches(texts), self.coefficients)})


def _stem_hashes(w: Words, length: int) -> np.ndarray:
    """Stems of longer words only, set apart from whole words of the same letters."""
    longer = w.ends - w.starts > length
    return np.where(longer, mixed(w.stems(length) + np.uint64(length)), w.hashes)


def _learned_stems(texts: list, toxic: np.ndarray) -> dict[int, float]:
    """Stems that toxic texts hold far more often than others, with their log-odds.

    A stem counts once per text. It is kept if its likelihood ratio is beyond what the
    luckiest of all stems would reach by chance.
    """
    found = []
    for part in batches(texts):
        w = words(texts[part])
        text = np.tile(w.texts().astype(np.uint64) + np.uint64(part.start), len(STEMS) + 1)
        stem = np.concatenate([w.hashes, *(_stem_hashes(w, n) for n in STEMS)])
        once = np.unique(mixed(stem + mixed(text + np.uint64(1))), return_index=True)[1]
        found.append((text[once], stem[once]))
    if not found or not toxic.any() or toxic.all():
        return {}
    text, stem = (np.concatenate(x) for x in zip(*found))
    stems, number = np.unique(stem, return_inverse=True)
    bad = np.bincount(number, toxic[text.astype(np.int64)], len(stems))
    good = np.bincount(number, minlength=len(stems)) - bad
    share = toxic.mean()
    both = bad + good
    ratio = 2 * (bad * np.log(np.maximum(bad, 1e-9) / (both * share)) + good * np.log(np.maximum(good, 1e-9) / (both * (1 - share))))
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((1 - toxic).sum() + 1))
    kept = (ratio > 2 * np.log(len(stems))) & (odds > 4)
    return dict(zip(stems[kept].tolist(), odds[kept].tolist()))


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 5000, max_chars: int = 20_000) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) marked 0 or 1 in ``labels`` (doc_id, toxic); null labels are left out.

    ``rows`` and ``max_chars`` bound the training sample. Without labels of both kinds only the known words count.
    """
    sample = training_texts(documents, labels, "toxic", rows, max_chars)
    texts, toxic = sample["text"].tolist(), sample["label"].to_numpy(dtype=float)
    lexicon = {h: (weight, INSULT) for h, weight in _learned_stems(texts, toxic).items()}
    for symbol, known in zip(SYMBOLS, (INSULTS, THREATS, TARGETS, NEGATIONS, SPEECH)):
        for word in known:
            lexicon[word_hash(word)] = max(lexicon.get(word_hash(word), (0.0,))[0], 3.0), symbol
    stems = np.array(sorted(lexicon), np.uint64)
    model = ToxicityModel(stems, np.array([lexicon[int(h)][0] for h in stems]),
                          np.array([SYMBOLS.index(lexicon[int(h)][1]) for h in stems]), np.zeros(len(KINDS) + 2))
    features = [model.matches(texts[part]) for part in batches(texts)]
    prior = np.array([-3.0, *(0.0 if "denied" in k or "quoted" in k else 1.5 for k in KINDS), 0.5])
    model.coefficients = fit_logistic(np.concatenate(features), toxic, prior) if features else prior
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct ``score``: from 0 to 1 for each whole text; null and empty texts have no matches and so the lowest score."""
    return scored(text, model.score, "score double")
