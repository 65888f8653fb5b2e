"""Sources: landed CRM reply pages, workbooks and live paged query results."""
