from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of the operators' intermediate and output columns.
CLASHING_NAMES = (
    "key _key Lane before turn seat found aside others checksum hash start spans label size shard "
    "slot quality toxicity language contaminated containment n_words fingerprint component_id "
    "document_key item items host part blocks lists copy sequence_id offset odd.name"
).split()


@pytest.fixture(scope="session")
def cluttered() -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds columns whose names collide with the operators' own."""
    return lambda df: df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})
