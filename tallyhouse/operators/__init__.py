"""DataFrame transformations that are independent of where their input is stored.

- Feeds to fact tables: ``cleaning``, ``settlement``, ``adjustments``, ``exchange`` and ``star``.
- Fact tables to reports: ``filters``, ``marts``, ``cohorts``, ``kpis``, ``dashboards``, ``trends`` and ``fees``.
- Customers and products: ``customers``, ``identity``, ``addresses``, ``catalogue``, ``baskets`` and ``itemsets``.
- Data quality and estimation: ``quality``, ``expectations``, ``sketches`` and ``sampling``.
- General utilities: ``frames``, ``joins``, ``asof``, ``skew``, ``fuzzy`` and ``components``.
"""
