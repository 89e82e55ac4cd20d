"""Predictive models that help account owners act before a notice is due. They never affect who receives a notice."""
