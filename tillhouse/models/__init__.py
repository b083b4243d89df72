"""Models trained on sales line items, each with an evaluation metric."""
