"""Text preprocessing for language-model training: deduplicate, filter, decontaminate, mix and tokenize a corpus.

The operators take a DataFrame of documents with ``doc_id`` and ``text``, or of pages with ``page_id``, ``url`` and
``html``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- a null id is a valid id and sorts last;
- empty input produces an empty result;
- extra columns, regardless of name, are ignored by operators that report on rows, and preserved by operators that
  pass rows through.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the small NumPy kernels by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
