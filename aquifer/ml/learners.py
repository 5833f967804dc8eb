"""Named model configurations that jobs can select."""

from aquifer.ml.boosting import BoostedModel, Boosting
from aquifer.ml.forest import Forest, ForestModel

Learner = Forest | Boosting
Model = ForestModel | BoostedModel

FOREST = Forest(n_trees=100)
BOOSTED_DEFAULT = Boosting(n_rounds=100, max_depth=6, learning_rate=0.3)
BOOSTED_SUBSAMPLED = Boosting(
    n_rounds=300, max_depth=5, learning_rate=0.1, row_share=0.8, feature_share=0.8
)
BOOSTED_SHALLOW = Boosting(
    n_rounds=200, max_depth=3, learning_rate=0.01, feature_share=0.8
)

LEARNERS: dict[str, Learner] = {
    "forest": FOREST,
    "boosted_default": BOOSTED_DEFAULT,
    "boosted_subsampled": BOOSTED_SUBSAMPLED,
    "boosted_shallow": BOOSTED_SHALLOW,
}
