"""Request pricing.

Mappings, wildcards and tiers are resolved once per distinct route, producing a small price sheet. Requests are matched
to that sheet with a single equi-join, leaving only decimal arithmetic per request.
"""
