import random

import numpy as np

from tradelake.llm import toxicity


def some_votes(seed, texts=60, voters=12):
    rng = random.Random(seed)
    fired = [[rng.randrange(voters) for _ in range(rng.choice([0, 0, 1, 3, 6]))] for _ in range(texts)]
    return fired, toxicity.Votes.of(fired, voters)


def test_votes_add_up_like_a_dense_table():
    fired, votes = some_votes(1)
    table = np.array([np.bincount(np.array(f, int), minlength=12) for f in fired])
    by_voter, by_text = np.arange(12.0), np.arange(60.0)
    assert np.allclose(votes.by_text(by_voter, votes.words), table @ by_voter)
    assert np.allclose(votes.by_voter(by_text), by_text @ (table > 0))


def test_linear_fit_has_no_slope_left():
    fired, votes = some_votes(2)
    wanted = np.array([0.9 if 3 in f else 0.2 for f in fired])
    on_vote, on_words, intercept = toxicity.fit_linear(votes, wanted)
    table = np.array([np.bincount(np.array(f, int), minlength=12) for f in fired])
    design = np.column_stack([table > 0, np.log1p(table), np.ones(60)])
    weights = np.concatenate([on_vote, on_words, [intercept]])
    fitted = 1 / (1 + np.exp(-(design @ weights)))
    penalty = np.append(np.full(24, toxicity.RIDGE * 60), 1e-6)
    assert np.abs(design.T @ (fitted - wanted) + penalty * weights).max() < 1e-6


def test_label_model_corrects_wrong_labels():
    rng = np.random.default_rng(3)
    truth = np.arange(400) % 4 == 0
    fired = [[v for v in range(8) if rng.random() < (0.6 if toxic else 0.01)] for toxic in truth]
    given = truth.astype(float)
    given[[0, 4, 8]] = 0  # toxic texts labelled as clean
    posterior = toxicity.label_model(toxicity.Votes.of(fired, 8), given)
    several = np.array([len(f) >= 3 for f in fired])
    assert (posterior[several & truth] > 0.9).all()
    assert (posterior[~truth & np.array([not f for f in fired])] < 0.1).all()


def test_ten_thousand_voters_are_fitted_without_a_square_table():
    votes = toxicity.Votes.of([[i, (i * 7) % 10_000] for i in range(10_000)], 10_000)
    posterior = toxicity.label_model(votes, (np.arange(10_000) % 9 == 0).astype(float))
    assert np.isfinite(toxicity.fit_linear(votes, posterior)[0]).all()
