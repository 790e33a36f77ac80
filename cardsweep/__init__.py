"""Month-end breakage settlement on Spark.

Breakage is the balance left on a prepaid card when it expires.  This package
keeps the client-program dimension in step with daily cardholder imports,
backfills missing monthly totals, builds the month-end sheets (programs,
settlement, payments, card detail), exports the accounting file of invoices
and credit memos, and conforms tables migrated from other databases.

Every operator is a DataFrame -> DataFrame function planned by Catalyst; the
runnable jobs in ``cardsweep.plans`` take a SparkSession and the folder that
holds the source tables.
"""

__version__ = "0.1.0"
