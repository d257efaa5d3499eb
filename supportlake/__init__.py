"""Helpdesk and CRM analytics on Spark.

The package turns raw helpdesk (tickets, companies, contacts, agents, groups,
ticket fields) and CRM (customers, prospects, contacts) extracts into typed
current-state tables, then builds the ticket view, the day-grain ticket
history, the unified account list, domain ownership and the reverse-sync
payloads that carry CRM facts back to the helpdesk.

Modules:

* ``functions`` – column expressions (cleaning, parsing, JSON, names).
* ``operators`` – reusable DataFrame operators (latest row per key, upsert,
  contiguous chunking, connected components).
* ``sources`` – raw tables, landing files, versioned stores, paged API readers
  and the webhook writer.
* ``plans`` – the business models and reports, each a function of DataFrames.
* ``streaming`` – Structured Streaming jobs over landed extract files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
