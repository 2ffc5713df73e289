"""Entity resolution for related accounts and documents that the ERP stores separately."""
