"""Scoring of sequence examples; documents and model are made up for the test."""

import re

import numpy as np

from orrery.models.scoring import next_token_distributions
from orrery.operators.text import sequence_examples


def test_examples_are_scored_without_their_documents(spark, capsys):
    def load():
        return lambda inputs: {"top_ids": inputs[:, -1:].astype(np.int32) + 1, "top_probs": np.full((len(inputs), 1), 0.5)}

    docs = spark.createDataFrame([(1, [1, 2, 3, 7]), (2, [5])], "doc_id long, ids array<int>")
    scored = next_token_distributions(sequence_examples(docs, 2), load, length=2)
    assert sorted(map(tuple, scored.collect())) == [(1, 0, 3, [3], [0.5], 0.5), (1, 1, 7, [4], [0.5], None)]
    scored.explain("formatted")
    held = re.search(r"ArrowEvalPython\nInput \[\d+\]: \[(.*?)\]", capsys.readouterr().out).group(1)
    assert "target" in held and "ids" not in held
