"""Document ids derived from archive TREC ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def doc_id_from_trec_id(trec_id: Column) -> Column:
    """All decimal digits of the id from its first ``en`` on (or of the whole
    id when it has no ``en``), as a string that keeps leading zeros.

    ``webarc-en0040-54-00000`` gives ``00405400000``.
    """
    start = F.greatest(F.instr(trec_id, "en"), F.lit(1))
    return F.regexp_replace(trec_id.substr(start, F.length(trec_id)), r"[^0-9]", "")
