"""The jobs, one module per workload; each job takes ``(spark, data_dir)``.

* ``panel``     epidemic panels: rates, peaks, running dose totals, extracts
* ``housing``   property-sales cleaning and its cell-level check
* ``sheets``    comparison of two versions of a worksheet
* ``films``     film catalogue profile, correlations and regression
* ``products``  product page prices, the CSV price log, ranges and drops
* ``pages``     titles and headings of stored pages
* ``jobs``      job-board crawl: search URLs, listing chains, job records
"""
