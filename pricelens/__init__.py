"""pricelens: Spark jobs for healthcare price-transparency rate files.

Insurers publish very large JSON documents listing the prices they have
negotiated with providers.  This package turns the elements of those
documents into flat tables (provider groups, negotiated rates), resolves
remote provider references, matches providers against a registry, reports
on the results and exports them, all as DataFrame operations that Spark
plans and distributes.
"""

__version__ = "0.1.0"
