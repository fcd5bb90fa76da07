['no_finding', 'enlarged_cardiomediastinum', 'cardiomegaly', 'lung_opacity', 'pneumonia',
 'pleural_effusion', 'pleural_other', 'fracture', 'support_devices']
