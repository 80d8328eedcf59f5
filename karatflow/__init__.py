"""karatflow: jewellery purchase orders to production-ready order tables on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
``Column -> Column`` rules (``functions``), readers and writers (``sources``),
batch jobs over a folder of tables (``plans``) and continuous jobs over the
order stream (``streaming``).  Every job works on many order books at once:
each book is a ``batch_id``, and everything that depends on a book (footer
rows, sparse columns, export groups) is computed per ``batch_id``.
"""

from karatflow.profile import DEFAULT, Profile

__all__ = ["DEFAULT", "Profile"]
