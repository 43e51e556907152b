"""Test models against known patterns, brute-force results and held-out rows. Small inputs are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from chattally.models import (
    bots,
    channel_recommendations,
    channel_suggestions,
    lapsing,
    rhythms,
    topics,
)
from chattally.models.evaluation import read_metrics
from chattally.plans import dashboard
from chattally.schemas import MEMBER_SCHEMA
from chattally.sources.dataset import Dataset
from tests.support import (
    at,
    frame,
    message,
    create_messages_df,
    collect_sorted_rows,
    fetch_sql_rows,
    create_stop_words_df,
)

TOPIC_WORDS = {
    "garden": ["tulip", "shovel", "compost", "seedling", "hedge", "lawn"],
    "music": ["guitar", "chorus", "tempo", "melody", "drums", "stage"],
    "space": ["orbit", "rocket", "comet", "nebula", "lander", "crater"],
}
WORD_TO_TOPIC = {word: topic for topic, words in TOPIC_WORDS.items() for word in words}


def make_topic_messages(count, **fields):
    rng = random.Random(count)
    return [
        message(
            channel=topic, message=" ".join(["the", *rng.choices(words, k=4)]), **fields
        )
        for topic, words in TOPIC_WORDS.items()
        for _ in range(count)
    ]


def make_messages_at_hours(user_id, hours):
    return [
        message(user_id=user_id, sent_at=at("2024-01-15") + timedelta(hours=h))
        for h in hours
    ]


class TestActivityClustering:
    def test_users_are_assigned_to_nearest_saved_centroid(self, spark, samples, store):
        messages_df = Dataset(spark, samples / "sf0.01").messages
        clustered_df = rhythms.cluster_activity_profiles(messages_df, store)
        users = clustered_df.join(
            rhythms.build_hourly_profiles(messages_df), "user_id"
        ).collect()
        saved_clusters = collect_sorted_rows(
            rhythms.get_mean_profile_table(store).read()
        )
        assert [row[:2] for row in saved_clusters] == sorted(
            Counter(u.cluster_id for u in users).items()
        )
        centroids = np.array([profile for *_, profile in saved_clusters])
        assert len(centroids) == 4
        for user in users:
            assert (
                np.linalg.norm(centroids - user.profile, axis=1).argmin()
                == user.cluster_id
            )

    def test_identical_profiles_share_cluster_and_low_activity_users_are_excluded(
        self, spark, store
    ):
        rows = [
            *make_messages_at_hours("night", [3, 2] * 10),
            *make_messages_at_hours("night too", [2, 3] * 20),
            *make_messages_at_hours("noon", [12] * 20),
            *make_messages_at_hours("light", [5] * 19),
            *make_messages_at_hours("", [7] * 30),
        ]
        night_user, other_night_user, noon_user = collect_sorted_rows(
            rhythms.cluster_activity_profiles(create_messages_df(spark, rows), store)
        )
        assert [night_user[:3], noon_user[:3]] == [("night", 20, 2), ("noon", 20, 12)]
        assert night_user[3] == other_night_user[3] and {
            night_user[3],
            noon_user[3],
        } == {0, 1}


class TestChannelSuggestions:
    def test_classifies_by_words_and_falls_back_to_busiest_channel(self, spark, store):
        new_rows = [
            message(batch_no=7, channel="brand new", message="ROCKET to the comet"),
            message(batch_no=7, channel="brand new", message="ROCKET to the comet"),
            message(batch_no=7, channel="space", message="🙂"),
            message(batch_no=7, server_id="unseen", message="tulip"),
            message(batch_no=8, message=None),
        ]
        rows = [
            *make_topic_messages(20),
            message(channel="music", message="tempo"),
            *new_rows,
        ]
        suggestions_df = channel_suggestions.suggest_channels(
            create_messages_df(spark, rows), create_stop_words_df(spark, "the"), store
        )
        assert collect_sorted_rows(
            suggestions_df.select("message", "suggested_channel")
        ) == [
            ("ROCKET to the comet", "space"),
            ("ROCKET to the comet", "space"),
            ("🙂", "music"),
        ]

    def test_suggests_small_channel_despite_low_share_of_each_word(self, spark, store):
        rare_words = [f"word{n}" for n in range(6)]
        texts = [*rare_words, *["chatter"] * 30]
        rows = [
            message(channel=f"large{n}", message=text)
            for n in range(49)
            for text in texts
        ]
        rows += [
            message(channel="small", message=" ".join(rare_words), batch_no=n)
            for n in (0, 0, 1)
        ]
        messages_df = create_messages_df(spark, rows)
        suggestions_df = channel_suggestions.suggest_channels(
            messages_df, create_stop_words_df(spark), store
        )
        assert collect_sorted_rows(suggestions_df.select("suggested_channel")) == [
            ("small",)
        ]

    def test_accuracy_on_latest_sample_batch_beats_majority_baseline(
        self, spark, samples, store
    ):
        dataset = Dataset(spark, samples / "sf0.01")
        suggestions_df = channel_suggestions.suggest_channels(
            dataset.messages, dataset.stop_words, store
        )
        ((expected_count,),) = fetch_sql_rows(
            samples / "sf0.01",
            """SELECT count(*) FROM messages
               WHERE batch_no = 5 AND server_id <> '' AND channel <> '' AND message <> ''""",
        )
        metrics = read_metrics(store, channel_suggestions.MODEL)
        is_correct = [
            row.channel == row.suggested_channel for row in suggestions_df.collect()
        ]
        assert len(is_correct) == expected_count
        assert np.mean(is_correct) == metrics["accuracy"]
        assert metrics["accuracy"] > metrics["baseline_accuracy"] + 0.1


class TestChannelRecommendations:
    def test_recommendations_match_brute_force_scoring(self, spark):
        rng = random.Random(2)
        counts = Counter(
            (rng.choice("st"), str(rng.randrange(25)), f"c{int(rng.expovariate(0.35))}")
            for _ in range(260)
        )
        counts["tiny", "1", "only"] = 1
        visits_by_user = defaultdict(dict)
        for (server, user, channel), count in counts.items():
            visits_by_user[server, user][channel] = count
        top_channel = {
            key: min(visits, key=lambda c: (-visits[c], c))
            for key, visits in visits_by_user.items()
        }

        expected = []
        for (server, user), visits in sorted(visits_by_user.items()):
            users = [key for key in visits_by_user if key[0] == server]
            peers = [
                key for key in users if top_channel[key] == top_channel[server, user]
            ]
            scores = {}
            for channel in {c for key in users for c in visits_by_user[key]} - set(
                visits
            ):
                smoothed_count = (
                    20.0
                    * sum(channel in visits_by_user[key] for key in users)
                    / len(users)
                )
                smoothed_count += sum(channel in visits_by_user[key] for key in peers)
                scores[channel] = smoothed_count / (len(peers) + 20)
            recommended = sorted(scores, key=lambda c: (-scores[c], c))[:2]
            for rank, channel in enumerate(recommended, 1):
                expected.append(
                    (server, user, rank, channel, pytest.approx(scores[channel]))
                )

        schema = "server_id string, user_id string, channel string, count bigint"
        visits_df = frame(
            spark, schema, [(*key, count) for key, count in counts.items()]
        )
        assert (
            collect_sorted_rows(channel_recommendations.recommend(visits_df))
            == expected
        )

    def test_sample_hits_beat_random_baseline(self, spark, samples, store):
        messages_df = Dataset(spark, samples / "sf0.1").messages
        channel_recommendations.recommend_channels(messages_df, store)
        metrics = read_metrics(store, channel_recommendations.MODEL)
        assert metrics["hits"] > 1.2 * metrics["random_hits"] > 50


class TestBotDetection:
    def test_held_out_sample_bots_score_higher_than_humans(self, spark, samples, store):
        dataset = Dataset(spark, samples / "sf0.1")
        scored_rows = bots.score_accounts(
            dataset.messages, dataset.members, store
        ).collect()
        assert all(
            0 <= row.bot_score <= 1 and row.message_count >= 10 for row in scored_rows
        )
        assert all(row.held_out == (row.user_id[-1] in "012") for row in scored_rows)
        bot_scores, human_scores = (
            np.array(
                [
                    r.bot_score
                    for r in scored_rows
                    if r.held_out and r.has_bot_role is label
                ]
            )
            for label in (True, False)
        )
        pairwise_auc = (bot_scores[:, None] > human_scores).mean()
        reported_auc = read_metrics(store, bots.MODEL_NAME)["held_out_area_under_roc"]
        assert pairwise_auc > 0.8 and reported_auc == pytest.approx(
            pairwise_auc, abs=0.01
        )

    def test_excludes_labeled_and_predicted_bots(self, spark):
        scores = [
            ("marked", True, 0.1),
            ("unmarked", None, 0.9),
            ("unlisted", None, 0.5),
        ]
        scored_df = frame(
            spark, "user_id string, has_bot_role boolean, bot_score double", scores
        )
        users_df = frame(spark, "user_id string", [*scores, ("too quiet to score",)])
        assert collect_sorted_rows(bots.exclude_bots(users_df, scored_df)) == [
            ("too quiet to score",),
            ("unlisted",),
        ]

    def test_scores_are_neutral_when_training_data_lacks_a_class(self, spark, store):
        user_ids = ["10", "13", "14", "", None]
        rows = [
            message(user_id=user, message=None, sent_at=None) for user in user_ids
        ] * 10
        members = [
            ("10", "", "", "", "mod, bot "),
            ("10",),
            ("13", "", "", "", "Bot,robot"),
        ]
        scored_df = bots.score_accounts(
            create_messages_df(spark, rows), frame(spark, MEMBER_SCHEMA, members), store
        )
        assert collect_sorted_rows(scored_df) == [
            ("10", 10, True, True, 0.5),
            ("13", 10, False, False, 0.5),
            ("14", 10, None, False, 0.5),
        ]


class TestChurnPrediction:
    CUTOFF = at("2024-06-01")

    def test_sample_risk_scores_beat_count_baseline_without_data_leakage(
        self, spark, samples, store
    ):
        messages_df = Dataset(spark, samples / "sf0.1").messages
        predictions = collect_sorted_rows(
            lapsing.predict_churn(messages_df, self.CUTOFF, store)
        )
        _, message_count, churned, risk = map(np.array, zip(*predictions))

        def compute_auc(score):
            return (np.sign(score[churned, None] - score[~churned]).mean() + 1) / 2

        assert (
            compute_auc(risk) > compute_auc(1 / message_count) + 0.02
            and ((risk > 0) & (risk < 1)).all()
        )
        expected_metrics = {
            "area_under_roc": compute_auc(risk),
            "baseline_area": compute_auc(1 / message_count),
        }
        assert read_metrics(store, lapsing.MODEL) == pytest.approx(expected_metrics)
        pre_cutoff_df = messages_df.filter(messages_df.sent_at < self.CUTOFF)
        pre_cutoff_predictions = collect_sorted_rows(
            lapsing.predict_churn(pre_cutoff_df, self.CUTOFF, store)
        )
        assert [row[3] for row in pre_cutoff_predictions] == list(risk)

    def test_windows_include_start_and_exclude_end(self, spark, store):
        window = timedelta(days=90)
        epsilon = timedelta(microseconds=1)
        offsets = {
            "a": [-window, -window, window],
            "b": [-epsilon, window - epsilon],
            "c": [-epsilon, 0 * epsilon],
            "gone": [-window - epsilon, 0 * epsilon],
            "": [-epsilon],
        }
        rows = [
            message(user_id=u, sent_at=self.CUTOFF + offset)
            for u in offsets
            for offset in offsets[u]
        ]
        predictions_df = lapsing.predict_churn(
            create_messages_df(spark, rows), self.CUTOFF, store
        )
        assert collect_sorted_rows(predictions_df) == [
            ("a", 2, True, 0.5),
            ("b", 1, False, 0.5),
            ("c", 1, False, 0.5),
        ]


@pytest.fixture(scope="module")
def large_vocabulary(spark):
    """Return messages with over 10,000 distinct synthetic words; one channel's occur at most six times each."""
    rng = random.Random(7)
    background_words = [
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(11_000)
    ]
    months = [at(f"2024-{month:02d}-01") for month in range(1, 7)]
    rows = [
        message(
            channel=f"c{n % 4}", sent_at=rng.choice(months), message=" ".join(words)
        )
        for n in range(14_000)
        for words in [rng.choices(background_words[n % 4 :: 4], k=6)]
    ]
    assert len({word for row in rows for word in row["message"].split()}) > 10_000
    rare_words = [
        "sextant",
        "sextant",
        "astrolabe",
        "astrolabe",
        "astrolabe",
        "astrolab",
    ]
    for month, word in zip(months, rare_words):
        text = f"brass horizon angle {word} noon latitude chart"
        rows.append(message(channel="sailing", sent_at=month, message=text))
    return create_messages_df(spark, rows)


def test_discovers_topic_among_rare_words(spark, store, large_vocabulary):
    topic_shares = topics.discover_topics(
        large_vocabulary, create_stop_words_df(spark), store, k=8
    ).collect()
    dominant_topics = [
        row for row in topic_shares if row.channel == "sailing" and row.share > 0.5
    ]
    assert len(topic_shares) == 30 * 8 and len(dominant_topics) == 6
    assert all(
        {"brass", "horizon", "latitude"} <= set(row.top_words.split())
        for row in dominant_topics
    )


def test_recovers_ground_truth_topic_for_each_channel(spark, store):
    rows = [
        row
        for month in range(1, 13)
        for row in make_topic_messages(month + 8, sent_at=at(f"2024-{month:02d}-01"))
    ]
    rows += [message(message="🙂"), message(channel=None), message(sent_at=None)]
    topic_shares_df = topics.discover_topics(
        create_messages_df(spark, rows), create_stop_words_df(spark, "the"), store, k=6
    )
    topics_by_document = defaultdict(list)
    for row in topic_shares_df.collect():
        topics_by_document[row.channel, row.month].append((row.share, row.top_words))
    assert len(topics_by_document) == 36
    for (channel, _), distribution in topics_by_document.items():
        assert sum(share for share, _ in distribution) == pytest.approx(1)
        assert set(max(distribution)[1].split()[:6]) == set(TOPIC_WORDS[channel])
