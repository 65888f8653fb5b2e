"""crmlens: CRM sales reporting on Spark.

The library turns raw CRM extracts (deals, forecasts, lead history, the staff
roster and landed API reply pages) into the sales team's reports:

* forecast attribution - for each won deal of the fiscal year, whether its
  account's forecasts were created after the close and how much they total;
* lead ownership - each lead's last SDR owner, sales owner and admin, folded
  from the owner-change log;

plus the extracts, audits, change-feed merges and streaming variants around
them. Every job is a plain DataFrame / Spark SQL plan: no work happens at
import time and nothing is collected to the driver on a data path.
"""

__version__ = "0.1.0"
