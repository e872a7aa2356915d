"""Financial reporting: adjusts sales for refunds, tax, shipping and exchange rates."""
