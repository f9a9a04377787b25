"""rebatewise: a PySpark engine for supplier rebate programs.

Cleans delivered partner, shop and rebate feeds into silver tables with an
exception ledger, runs gold monitoring detectors, builds reporting marts with
data contracts, and loads rebate files incrementally with Structured
Streaming. See `rebatewise.plans.queries` for the named products.
"""
