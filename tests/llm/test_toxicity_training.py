"""Training for toxicity runs on the driver and must leave it room for other work."""

import random
import tracemalloc

from basketlens.llm import toxicity


def test_training_keeps_small_tables():
    letters = random.Random(5)
    words = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(800)]  # made up for the test
    texts = [" ".join(letters.choices(words[:500] if number % 2 else words[300:], k=40)) for number in range(200)]
    tracemalloc.start()
    try:
        model = toxicity.fit(texts, [number % 2 for number in range(200)])
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 250e6
    scores = model.scores([" ".join(words[:30]), " ".join(words[-30:])])
    assert scores[0] > 0.9 and scores[1] < 0.1
