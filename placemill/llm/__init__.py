"""Text corpus preprocessing for language model training.

Filtering      ``url_rules``, ``licenses``, ``toxicity``, ``language``, ``cross_entropy``
Deduplication  ``exact_copies``, ``simhash``, ``embeddings``
Tokenization   ``bpe``, ``infilling``, ``packing``
Vector search  ``retrieval``, ``vector_codes``

``queries`` applies each of them to a directory of tables. Nothing else in placemill imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so these modules run on executors that don't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
