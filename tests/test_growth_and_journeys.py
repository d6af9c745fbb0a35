"""User growth, journeys and spellings over small made-up rows, against results worked out by hand or plain loops."""

import random

import pytest

from lodestar.operators import growth, journeys, spellings
from tests.test_edge_cases import T, frames, rows


def test_growth_counts_quiet_months(spark):
    sessions = [("a", 1, "x", T(2021, 11, 1)), ("b", 1, "x", T(2021, 12, 1)), ("c", 1, "x", T(2022, 3, 1)),
                ("d", 2, "x", T(2021, 12, 5)), ("e", None, "x", T(2022, 6, 1)), ("d", 2, "x", T(2021, 12, 5))]
    c, s, _ = frames(spark, sessions, [])
    assert rows(growth.monthly_user_growth(c, s)) == [
        ("2021-11", 1, 1, 0, 0, 0), ("2021-12", 2, 1, 1, 0, 0), ("2022-01", 0, 0, 0, 0, 2),
        ("2022-02", 0, 0, 0, 0, 0), ("2022-03", 1, 0, 0, 1, 0)]
    assert rows(growth.monthly_user_growth(c.limit(0), s)) == []


def test_users_count_as_long_as_they_are_followed(spark):
    # User 1 buys on day 0 and user 2 on day 2; user 3 came a day before the last session, so only day 0 counts.
    sessions = [("a", 1, "x", T(2022, 1, 1)), ("b", 2, "x", T(2022, 1, 1, 23)), ("c", 2, None, T(2022, 1, 3, 1)),
                ("d", 3, "x", T(2022, 1, 9)), ("e", 4, None, T(2022, 1, 10))]
    c, s, t = frames(spark, sessions, [("a", True, 1), ("a", None, None), ("c", False, 5)])
    assert rows(growth.time_to_first_purchase(c, s, t)) == [
        ("x", 0, 3, 1, pytest.approx(2 / 3)), ("x", 2, 1, 1, 0.0)]
    assert rows(growth.time_to_first_purchase(c.limit(0), s, t)) == []


def plain_attribution(users, without=None):
    """Chance of conversion by following the chain's shares step by step."""
    steps = {}
    for history in users:
        at = "start"
        for i, (channel, paid) in enumerate(history):
            steps.setdefault(at, []).append(channel)
            last = i == len(history) - 1
            if paid or last:
                steps.setdefault(channel, []).append("yes!" if paid else "no!")
            at = "start" if paid else channel
    share, won = {"start": 1.0}, 0.0
    for _ in range(3000):
        following = {}
        for at, part in share.items():
            for target in steps[at]:
                chance = part / len(steps[at])
                if target == "yes!":
                    won += chance
                elif target not in ("no!", without):
                    following[target] = following.get(target, 0) + chance
        share = following
    return won


def test_markov_attribution_equals_following_the_chain(spark):
    rng = random.Random(4)
    users = [[(rng.choice("abc"), rng.random() < 0.2) for _ in range(rng.randint(1, 6))] for _ in range(40)]
    sessions, txns = [], []
    for user, history in enumerate(users):
        for i, (channel, paid) in enumerate(history):
            name = f"{user:03d}-{i}"
            # Some successive sessions share a time, so their ids decide.
            sessions.append((name, user, channel, T(2022, 1, 1 + i // 2, 5)))
            txns += [(name, False, 1)] * (2 * paid)
    whole = plain_attribution(users)
    effects = {c: 1 - plain_attribution(users, c) / whole for c in "abc"}
    converted = sum(paid for history in users for _, paid in history)
    out = rows(journeys.markov_channel_attribution(*frames(spark, sessions, txns)))
    assert out == [(c, pytest.approx(effects[c]), pytest.approx(converted * effects[c] / sum(effects.values())))
                   for c in "abc"]


def test_rare_and_unknown_channels_are_judged_together(spark):
    sessions = [(f"s{i}", i, "often", T(2022, 1, 1)) for i in range(199)] + [("r", 0, "rare", T(2022, 1, 2))]
    c, s, t = frames(spark, sessions, [])
    assert rows(journeys.markov_channel_attribution(c, s, t)) == [("often", 0.0, 0.0), (None, 0.0, 0.0)]
    assert rows(journeys.markov_channel_attribution(c.limit(0), s, t)) == []


def test_channels_share_the_most_used_spelling(spark):
    written = ["Paid Search", "paid-search", "paid-search", "ＰＡＩＤ search", "e-mail", "Email", "--", "!", None, "é", "é"]
    c, _, _ = frames(spark, [(f"s{i}", i, name, None) for i, name in enumerate(written)], [])
    assert rows(spellings.channel_spelling_map(c)) == sorted([
        ("Paid Search", 1, "paid-search"), ("paid-search", 2, "paid-search"), ("ＰＡＩＤ search", 1, "paid-search"),
        ("e-mail", 1, "Email"), ("Email", 1, "Email"), ("--", 1, "--"), ("!", 1, "!"),
        ("é", 1, "é"), ("é", 1, "é")], key=repr)
