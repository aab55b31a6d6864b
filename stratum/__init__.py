"""stratum: a layered retail warehouse built from Spark DataFrame operators.

The package keeps a landing (bronze) layer of change-captured rows, upserts it
into keyed silver tables, joins those into one wide table, derives dimensions
and facts, keeps type-2 history and runs data checks between the layers.

Sub-packages:

* ``sources``   - reading landing tables, CSV exports, change capture, table store
* ``operators`` - generic DataFrame operators (upsert, latest-per-key, SCD2, checks)
* ``functions`` - column-level helpers shared by the operators
* ``plans``     - the retail pipeline composed from the operators
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["schemas", "session"]
