SELECT requirement, intervals, uses FROM classify_requirements WHERE ecosystem = 'Cargo'
