"""atlasgraph: company-ownership warehouse loads as Spark jobs.

The library resolves free-text addresses from several ownership feeds to a
city and country through a gazetteer of city names, maps each feed's ids to
warehouse ids, and builds one typed, directed edge list over companies,
people, addresses, cities and countries.

Layout:
  sources/    reading the raw inputs with declared types, staged and published tables
  functions/  column expressions (address splitting, label rules, LIKE patterns)
  operators/  reusable DataFrame operators (substring joins, top-1 choice, ids, checks, graphs)
  plans/      the address and relation builds, their variants and reports
  streaming/  incremental forms of the leaked-feed jobs
  jobs        one function per named job, taking (spark, location)
"""

__version__ = "0.1.0"
