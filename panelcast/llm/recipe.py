"""Production settings shared by the corpus queries and the corpus pipeline."""

from panelcast.llm.packing import sequence_costs

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
MIN_DUPLICATE_WORDS = 50
MIX_PARAMS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
SEQUENCE_COSTS = sequence_costs([512, 1_024, 2_048, 4_096, 8_192])
